"""Skew-aware joins and row expansion that keep tasks balanced when the data has hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from txnsieve.scratch import checkpoint_dataframe

BROADCAST_BYTES = 64 * 2**20
ROWS_PER_TASK = 1_000_000
COPIES_PER_CHUNK = 10_000


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` fits in ``BROADCAST_BYTES``. This scans the data, so it should be checkpointed."""
    row_bytes = F.lit(16 * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        if not isinstance(field.dataType, AtomicType):
            return False
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits the broadcast limit, or a sort-merge join hint otherwise."""
    return df.hint("broadcast" if fits_broadcast(df) else "shuffle_merge")


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left_df.join(right_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_group_summary(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    size: str,
    how: str = "inner",
) -> DataFrame:
    """Join each row to its group's summary using null-safe equality.

    ``summary_df`` must be checkpointed and have one row per key, with the key's row count in the column named by
    ``size``. A small summary is broadcast; otherwise this falls back to :func:`join_group_summary_salted`.
    """
    if fits_broadcast(summary_df):
        return join_null_safe(df, F.broadcast(summary_df), keys, how)
    return join_group_summary_salted(df, summary_df, keys, size, how)


def join_group_summary_salted(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    size: str,
    how: str = "inner",
) -> DataFrame:
    """Shuffle-join variant of :func:`join_group_summary` that salts hot keys in proportion to their row counts.

    A key is hot if it has more than ``ROWS_PER_TASK`` rows. There is at most one per ``ROWS_PER_TASK`` input
    rows, so the list of hot keys stays small.
    """
    n_salts = F.greatest(F.ceil(F.col(size) / ROWS_PER_TASK), F.lit(1)).cast("int")
    hot_groups_df = summary_df.filter(n_salts > 1)
    if not hot_groups_df.count():
        return join_null_safe(df, summary_df.hint("shuffle_merge"), keys, how)
    hot_keys_df = hot_groups_df.select(*keys, n_salts.alias("_n_salts")).distinct()
    # Salt by partition id: it is stable across task retries and can also spread out identical rows.
    salted_df = (
        join_null_safe(df, broadcast_if_small(hot_keys_df), keys, "left")
        .withColumn("_salt", F.spark_partition_id() % F.coalesce("_n_salts", F.lit(1)))
        .drop("_n_salts")
    )
    replicated_summary_df = summary_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return join_null_safe(
        salted_df, replicated_summary_df.hint("shuffle_merge"), [*keys, "_salt"], how
    ).drop("_salt")


def join_lookup(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join ``df`` to a checkpointed lookup table that may contain duplicate keys. Null keys never match.

    A small lookup table is broadcast. Otherwise rows are first counted per key, so that
    :func:`join_group_summary` can salt the hot keys.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys))
    lookup_with_counts_df = checkpoint_dataframe(
        lookup_df.join(df.groupBy(*keys).agg(F.count("*").alias("_n_rows")), list(keys))
    )
    return join_group_summary(df, lookup_with_counts_df, keys, "_n_rows").drop(
        "_n_rows"
    )


def repeat_rows(df: DataFrame, n_copies: Column) -> DataFrame:
    """Repeat each row ``n_copies`` times. Large counts are split into chunks that are exploded in parallel."""
    chunks_df = (
        df.withColumn("_copies", n_copies.cast("bigint"))
        .filter(F.col("_copies") > 0)
        .withColumn(
            "_done",
            F.explode(
                F.sequence(F.lit(0), F.col("_copies") - 1, F.lit(COPIES_PER_CHUNK))
            ),
        )
        .repartition(*df.columns, "_done")
    )
    chunk_size = F.least(F.col("_copies") - F.col("_done"), F.lit(COPIES_PER_CHUNK))
    return chunks_df.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), chunk_size))
    ).select(*df.columns)
