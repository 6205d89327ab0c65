"""Test that shards are balanced, contiguous and complete."""

from collections import defaultdict

import pytest

from tests.llm.corpus import (
    edge_case_rows,
    make_documents_df,
    sorted_rows,
    generate_text,
)
from txnsieve.llm.sharding import assign_shards, write_shards


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        shards[row.shard].append(row)
    assert all(
        [row.slot for row in shard] == list(range(len(shard)))
        for shard in shards.values()
    )
    return shards


def test_edge_case_rows_preserve_columns_and_get_unique_slots(spark):
    docs = make_documents_df(spark, edge_case_rows())
    actual = assign_shards(docs, 8).collect()
    assert sorted_rows(row[: len(docs.columns)] for row in actual) == sorted_rows(
        docs.collect()
    )
    assert all(row.size == len((row.text or "").encode()) + 1 for row in actual)
    assert set(group_by_shard(actual)) <= set(range(8))


@pytest.mark.parametrize("n_shards", [1, 8, 31])
def test_shard_boundaries_stay_near_targets_under_skew(spark, n_shards):
    texts = [
        generate_text(0, 30) if doc_id % 3 == 0 else generate_text(doc_id // 6 + 1, 20)
        for doc_id in range(1500)
    ]
    actual = assign_shards(
        make_documents_df(spark, list(enumerate([*texts, generate_text(9, 150)]))),
        n_shards,
    ).collect()
    total_size = sum(row.size for row in actual)
    max_row_size = max(row.size for row in actual)
    offset = 0
    shards = group_by_shard(actual)
    for shard in range(n_shards):
        assert abs(offset - total_size * shard / n_shards) < max_row_size
        offset += sum(row.size for row in shards[shard])
    non_skewed_rows = [row for row in actual if row.text != generate_text(0, 30)]
    assert len({(row.text, row.shard) for row in non_skewed_rows}) == len(
        {row.text for row in non_skewed_rows}
    )


def test_written_shards_preserve_global_order_regardless_of_partitioning(
    spark, tmp_path
):
    rows = [(doc_id, generate_text(doc_id % 150, 15)) for doc_id in range(200)]
    [expected] = group_by_shard(
        assign_shards(make_documents_df(spark, rows, 1), 1).collect()
    ).values()
    write_shards(make_documents_df(spark, rows, 7), str(tmp_path / "shards"), 5)
    shards = group_by_shard(spark.read.parquet(str(tmp_path / "shards")).collect())
    assert [row.doc_id for shard in range(5) for row in shards[shard]] == [
        row.doc_id for row in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents_df(spark, []), 8).collect() == []
