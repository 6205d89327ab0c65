"""Exact top-k inner product search using a Voronoi kNN join (Lu et al. 2012).

Data vectors are scaled by the largest norm and lifted onto the unit sphere with an extra coordinate; queries are
normalised and padded with a 0. A higher inner product then means a shorter distance, so the triangle inequality applies.

1. Assign queries and data vectors to the cell of their nearest pivot.
2. Use per-cell statistics to bound the distance from a cell's queries to their k-th neighbour.
3. Group neighbouring query cells, and replicate each data vector only to the groups whose bounds it satisfies.
4. Process each group in blocks of bounded size on both sides, regardless of cell skew.

The bounds are used only for pruning; scores are exact integers. Without cluster structure nothing can be pruned, and
the join costs as much as a block nested loop join.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnsieve.llm.frames import repartition_by_keys
from txnsieve.scratch import materialize_to_parquet

MAX_PIVOTS = 1024
MIN_GROUPS = 4
QUERIES_PER_BLOCK = 8192
DATA_PER_BLOCK = 16384
QUERIES_PER_PRODUCT = 128
# Allows for rounding error in unit-sphere distances, so that pruning never drops a tie.
DISTANCE_TOLERANCE = 1e-6
NEIGHBOUR_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
BLOCK_KEYS = ("group", "query_block", "data_block")


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize each ``embedding`` as floor(scale * x), returning ``vec_id`` and the integer ``vector``.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    embedding = F.col("embedding").cast("array<double>")
    is_valid = F.forall(
        embedding, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    vector = F.transform(embedding, lambda x: F.floor(x * scale))
    return embeddings.filter(is_valid).select("vec_id", vector.alias("vector"))


def top_k_join(queries: DataFrame, data: DataFrame, k: int) -> DataFrame:
    """Find up to ``k`` data rows with the highest inner product for each query, excluding the query's own id.

    Both inputs have ``vec_id`` and an integer ``vector``. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; ties go to the smaller ``vec_id``. Rows with a null id, vector or component are dropped, and shorter
    vectors are zero-padded. Duplicate data rows are separate candidates, while queries are deduplicated by id,
    keeping the greatest vector. A score that overflows 64 bits raises an error. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = data.sparkSession
    data = _filter_valid_vectors(data)
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    squared_norm = F.aggregate(
        F.col("vector").cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    n_data, width, largest_norm = data.agg(
        F.count("*"), F.max(F.size("vector")), F.sqrt(F.max(squared_norm))
    ).first()
    if not n_data:
        return _rank_top_k(spark.createDataFrame([], NEIGHBOUR_SCHEMA), k)

    lift_data = partial(_lift_data, width=width, largest_norm=largest_norm or 1.0)
    pivot_sample = (
        data.orderBy(F.xxhash64("vec_id"), "vector")
        .limit(min(math.isqrt(n_data), MAX_PIVOTS))
        .toArrow()
    )
    pivots = np.unique(lift_data(pivot_sample["vector"]), axis=0)
    data = materialize_to_parquet(_assign_cells(data, pivots, lift_data))
    queries = materialize_to_parquet(
        _assign_cells(queries, pivots, partial(_lift_queries, width=width))
    )
    query_routes, data_routes, n_blocks = _plan_routes(queries, data, pivots, k)

    # The routing tables are small enough to broadcast: at most one row per pivot (queries) or pivot pair (data).
    routed_queries = queries.join(
        F.broadcast(spark.createDataFrame(query_routes)), "cell"
    )
    routed_data = data.join(F.broadcast(spark.createDataFrame(data_routes)), "cell")
    routed_data = routed_data.filter(F.col("distance") >= F.col("least_distance"))
    routed_queries = repartition_by_keys(
        _in_blocks(routed_queries, "query_block", "data_block"), n_blocks, *BLOCK_KEYS
    ).groupBy(*BLOCK_KEYS)
    routed_data = repartition_by_keys(
        _in_blocks(routed_data, "data_block", "query_block"), n_blocks, *BLOCK_KEYS
    ).groupBy(*BLOCK_KEYS)
    candidates = routed_queries.cogroup(routed_data).applyInArrow(
        lambda left, right: _block_top_k(left, right, width, k), NEIGHBOUR_SCHEMA
    )
    return _rank_top_k(candidates, k)


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return rows.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _assign_cells(rows: DataFrame, pivots: np.ndarray, lift: partial) -> DataFrame:
    """Add the ``cell`` of each row's nearest pivot and the ``distance`` to that pivot."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), MAX_PIVOTS):
                chunk = batch[start : start + MAX_PIVOTS]
                distances = _distances(lift(chunk["vector"]), pivots)
                chunk = chunk.append_column("cell", distances.argmin(axis=1))
                yield chunk.append_column("distance", distances.min(axis=1))

    return rows.mapInArrow(
        assign, "vec_id bigint, vector array<bigint>, cell bigint, distance double"
    )


def _plan_routes(
    queries: DataFrame, data: DataFrame, pivots: np.ndarray, k: int
) -> tuple[pa.Table, pa.Table, int]:
    """Return cell-to-group routing tables for queries and data (with a minimum pivot distance), and the block count."""
    query_cell, n_queries, query_radius = _cell_summaries(queries)
    data_cell, n_data, data_radius = _cell_summaries(data)
    pivot_distances = _distances(pivots[query_cell], pivots)
    search_radius = query_radius + _neighbour_bounds(data, pivot_distances, k)

    # A vector at distance d from its pivot is at least (pivot_distances - query_radius - d) from any query in the cell.
    group = _group_cells(pivot_distances[:, query_cell], n_queries)
    min_distance = np.full((group.max(initial=-1) + 1, len(data_cell)), math.inf)
    np.minimum.at(
        min_distance,
        group,
        pivot_distances[:, data_cell]
        - (query_radius + search_radius)[:, None]
        - DISTANCE_TOLERANCE,
    )
    is_candidate = min_distance <= data_radius
    n_query_blocks = np.ceil(np.bincount(group, n_queries) / QUERIES_PER_BLOCK).astype(
        np.int64
    )
    n_data_blocks = np.ceil(is_candidate @ n_data / DATA_PER_BLOCK).astype(np.int64)

    def build_routes(groups: np.ndarray, **columns: np.ndarray) -> pa.Table:
        block_counts = {
            "n_query_blocks": n_query_blocks[groups],
            "n_data_blocks": n_data_blocks[groups],
        }
        return pa.table({"group": groups, **block_counts, **columns})

    group_idx, cell_idx = np.nonzero(is_candidate)
    data_routes = build_routes(
        group_idx, cell=data_cell[cell_idx], least_distance=min_distance[is_candidate]
    )
    return (
        build_routes(group, cell=query_cell),
        data_routes,
        int(n_query_blocks @ n_data_blocks),
    )


def _cell_summaries(rows: DataFrame) -> list[np.ndarray]:
    """Return the ids, row counts and radii of the non-empty cells."""
    cells = (
        rows.groupBy("cell")
        .agg(F.count("*"), F.max("distance"))
        .toArrow()
        .sort_by("cell")
    )
    return [column.to_numpy() for column in cells.columns]


def _neighbour_bounds(
    data: DataFrame, pivot_distances: np.ndarray, k: int
) -> np.ndarray:
    """Return a radius around each query pivot that contains k + 1 distinct ids, as one may be the query's own."""
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance", "vec_id"))
    nearest = (
        data.select("cell", "vec_id", "distance", rank.alias("place"))
        .filter(F.col("place") <= k + 1)
        .toArrow()
    )
    nearest = nearest.take(
        np.unique(nearest["vec_id"].to_numpy(), return_index=True)[1]
    )
    if len(nearest) <= k:
        return np.full(len(pivot_distances), math.inf)
    cell = nearest["cell"].to_numpy()
    distance = nearest["distance"].to_numpy()
    return np.array(
        [
            np.partition(to_pivots[cell] + distance, k)[k]
            for to_pivots in pivot_distances
        ]
    )


def _group_cells(pivot_distances: np.ndarray, n_queries: np.ndarray) -> np.ndarray:
    """Assign group ids greedily: seed each group with an unassigned cell and add the nearest ones up to capacity."""
    capacity = min(math.ceil(n_queries.sum() / MIN_GROUPS), QUERIES_PER_BLOCK)
    group = np.full(len(n_queries), -1)
    while len(unassigned := np.flatnonzero(group < 0)):
        nearest = unassigned[
            np.argsort(pivot_distances[unassigned[0], unassigned], kind="stable")
        ]
        n_cells = max(
            np.searchsorted(np.cumsum(n_queries[nearest]), capacity, "right"), 1
        )
        group[nearest[:n_cells]] = group.max() + 1
    return group


def _in_blocks(rows: DataFrame, own: str, other: str) -> DataFrame:
    """Hash each row into a block on its own side of the join and replicate it for every block on the other side."""
    blocks: dict[str, Column] = {
        own: F.pmod(F.xxhash64("vec_id"), F.col(f"n_{own}s")),
        other: F.explode(F.sequence(F.lit(0), F.col(f"n_{other}s") - 1)),
    }
    return rows.select(
        "group",
        *(blocks[name].alias(name) for name in BLOCK_KEYS[1:]),
        "vec_id",
        "vector",
    )


def _block_top_k(queries: pa.Table, data: pa.Table, width: int, k: int) -> pa.Table:
    """Return the top k matches in a data block for each query in a query block."""
    data = data.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    data_ids = data["vec_id"].to_numpy()
    left, right = _to_matrix(queries["vector"], width), _to_matrix(
        data["vector"], width
    )
    # float64 is exact for integers below 2**53; fall back to Python integers for larger products.
    score_bound = math.prod(
        np.linalg.norm(side, axis=1).max(initial=0) for side in (left, right)
    )
    left, right = (
        side.astype(np.float64 if score_bound < 2**52 else object)
        for side in (left, right)
    )

    results = [np.empty((3, 0), np.int64)]
    for start in range(0, len(left) if len(right) else 0, QUERIES_PER_PRODUCT):
        chunk_ids = query_ids[start : start + QUERIES_PER_PRODUCT]
        scores = left[start : start + QUERIES_PER_PRODUCT] @ right.T
        is_self_match = chunk_ids[:, None] == data_ids
        scores[is_self_match] = -math.inf
        kth = max(len(right) - k, 0)
        cutoff = np.partition(scores, kth, axis=1)[:, kth, None]
        is_above = scores > cutoff
        is_tied = (scores == cutoff) & ~is_self_match
        is_within_k = np.cumsum(is_tied, axis=1, dtype=np.int32) <= k - is_above.sum(
            axis=1, keepdims=True
        )
        row, column = np.nonzero(is_above | is_tied & is_within_k)
        results.append(
            np.stack(
                [chunk_ids[row], data_ids[column], scores[row, column].astype(np.int64)]
            )
        )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``width``. Truncated components would only multiply zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(initial=0), width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def _lift_data(
    vectors: pa.Array | pa.ChunkedArray, width: int, largest_norm: float
) -> np.ndarray:
    points = _to_matrix(vectors, width) / largest_norm
    return np.column_stack(
        [points, np.sqrt(np.maximum(1 - (points * points).sum(axis=1), 0))]
    )


def _lift_queries(vectors: pa.Array, width: int) -> np.ndarray:
    points = _to_matrix(vectors, width)
    return np.pad(
        points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1),
        ((0, 0), (0, 1)),
    )


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (
        (points * points).sum(axis=1)[:, None]
        - 2 * points @ pivots.T
        + (pivots * pivots).sum(axis=1)
    )
    return np.sqrt(np.maximum(squared, 0))
