"""Split a corpus into contiguous shards of nearly equal size using global prefix sums of document bytes.

Documents are ordered by text hash, which mixes sources and keeps identical texts adjacent, and then range-partitioned
into ranges of bounded size. Per-range totals give each range's global offset, and a window within the range gives each
document's offset. Shard boundaries are evenly spaced over the total size. Assignments are planned on a narrow table of
hashes and sizes, so the texts are shuffled only once, and no window spans the corpus or a shard.
"""

import math
from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnsieve.llm.arrays import null_to_empty
from txnsieve.llm.frames import row_struct
from txnsieve.scratch import checkpoint_dataframe, materialize_to_parquet

RANGE_BYTES = 32 * 2**20
MAX_RANGES = 2**18
# Salt the sort key's low bits with a hash of the id, so duplicates of one text can spread across many ranges.
ID_BITS = 26


def assign_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """Add ``size``, ``shard`` (zero-based) and ``slot`` (consecutive from 0 within a shard) to every row of ``docs``.

    A document's size is the UTF-8 byte length of its ``text`` plus 1; null text counts as empty. Each shard boundary
    deviates from its target by less than the largest document's size. Identical texts stay in one shard if their total
    size is at most that size; larger groups can be split. With few documents a shard may be empty.

    Duplicate rows and null ids get their own slots, and the result does not depend on input partitioning.
    Existing ``size``, ``shard`` and ``slot`` columns are replaced; other columns are preserved.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    text = null_to_empty(F.col("text"))
    sort_key = F.xxhash64(text).bitwiseAND(-(2**ID_BITS)) + F.pmod(
        F.xxhash64("doc_id"), F.lit(2**ID_BITS)
    )
    size = F.octet_length(text).cast("bigint") + 1
    keyed = docs.select(
        row_struct(), "doc_id", sort_key.alias("place"), size.alias("size")
    )
    keyed = keyed.withColumn("text_group", F.shiftright("place", ID_BITS))

    metadata = materialize_to_parquet(keyed.drop("row"))
    n_bytes, max_doc_size = (
        value or 1 for value in metadata.agg(F.sum("size"), F.max("size")).first()
    )
    add_positions = _make_shard_assigner(metadata, n_bytes, n_shards)
    shard_plan = add_positions(metadata)

    # Both broadcast tables have at most one row per shard.
    group_stats = shard_plan.groupBy("text_group").agg(
        F.min("shard").alias("group_shard"),
        F.max("shard").alias("last_shard"),
        F.sum("size").alias("n_bytes"),
    )
    needs_override = (F.col("group_shard") < F.col("last_shard")) & (
        F.col("n_bytes") <= max_doc_size
    )
    overrides = F.broadcast(
        checkpoint_dataframe(
            group_stats.filter(needs_override).select("text_group", "group_shard")
        )
    )

    def colocate_duplicates(df: DataFrame) -> DataFrame:
        return df.join(overrides, "text_group", "left").withColumn(
            "shard", F.coalesce("group_shard", "shard")
        )

    shard_starts = (
        colocate_duplicates(shard_plan)
        .groupBy("shard")
        .agg(F.min("rows_before").alias("first_row"))
    )
    assigned = colocate_duplicates(add_positions(keyed)).join(
        F.broadcast(checkpoint_dataframe(shard_starts)), "shard"
    )
    row = (
        F.col("row").withField("size", F.col("size")).withField("shard", F.col("shard"))
    )
    return assigned.select(
        row.withField("slot", F.col("rows_before") - F.col("first_row")).alias("row")
    ).select("row.*")


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write :func:`assign_shards` output to a new directory as Parquet, partitioned by shard and sorted by slot."""
    assign_shards(docs, n_shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _make_shard_assigner(
    metadata: DataFrame, n_bytes: int, n_shards: int
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that adds each row's global index (``rows_before``) and the ``shard`` of its first byte."""
    n_cores = metadata.sparkSession.sparkContext.defaultParallelism
    n_ranges = min(max(math.ceil(n_bytes / RANGE_BYTES), 4 * n_cores), MAX_RANGES)
    bounds = metadata.approxQuantile(
        "place", [i / n_ranges for i in range(1, n_ranges)], 0.25 / n_ranges
    )
    bucketizer = Bucketizer(
        splits=sorted({-math.inf, 0.0, *bounds, math.inf}),
        inputCol="place",
        outputCol="range",
    )

    totals = (
        bucketizer.transform(metadata)
        .groupBy("range")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    )
    totals_window = Window.orderBy("range")
    offsets = [
        (F.sum(name).over(totals_window) - F.col(name)).alias(f"range_{name}")
        for name in ("bytes", "rows")
    ]
    range_offsets = F.broadcast(checkpoint_dataframe(totals.select("range", *offsets)))

    range_window = Window.partitionBy("range").orderBy("place", "doc_id", "size")
    cumulative_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    positions = {
        "bytes_before": F.col("range_bytes")
        + F.sum("size").over(cumulative_window)
        - F.col("size"),
        "rows_before": F.col("range_rows") + F.row_number().over(range_window) - 1,
    }
    shard = F.call_function(
        "div", F.col("bytes_before").cast("decimal(20,0)") * n_shards, F.lit(n_bytes)
    ).cast("int")

    def add_positions(df: DataFrame) -> DataFrame:
        bucketed = (
            bucketizer.transform(df)
            .join(range_offsets, "range")
            .withColumn("range", F.col("range").cast("int"))
        )
        return (
            bucketed.repartitionById(n_ranges + 1, F.col("range"))
            .withColumns(positions)
            .withColumn("shard", shard)
        )

    return add_positions
