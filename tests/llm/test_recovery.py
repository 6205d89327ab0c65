"""Test that results are unchanged when shuffle output is partially lost and recomputed, as after an executor failure."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import edge_case_rows, make_documents_df, sorted_rows
from txnsieve.llm.chat import format_fragments
from txnsieve.llm.knn_join import top_k_join
from txnsieve.llm.packing import pack_documents
from txnsieve.llm.sharding import assign_shards
from txnsieve.llm.simhash import drop_near_duplicates
from txnsieve.llm.suffix_dedup import find_repeats
from txnsieve.scratch import materialize_to_parquet
from txnsieve.session import session_setting


@pytest.fixture(autouse=True)
def exposed_shuffles(spark, monkeypatch):
    """Disable auto broadcast joins and suffix dedup materialization, which would mask upstream shuffle loss."""
    monkeypatch.setattr("txnsieve.llm.suffix_dedup.written_and_released", lambda df: df)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield


def as_chats(docs):
    """Format synthetic conversations, using each document as one turn."""
    role = F.when(F.col("doc_id") % 3 == 0, "assistant").otherwise("user")
    return format_fragments(
        docs.withColumns(
            {"conv_id": F.col("doc_id") % 5, "turn": F.col("doc_id"), "role": role}
        )
    )


def as_neighbours(docs):
    vectors = docs.selectExpr(
        "doc_id AS vec_id", "array(doc_id % 4, length(text) % 7) AS vector"
    )
    return top_k_join(vectors, vectors, 3)


def as_shards(docs):
    return assign_shards(docs, 8)


@pytest.mark.parametrize(
    "operator",
    [
        pack_documents,
        as_shards,
        drop_near_duplicates,
        find_repeats,
        as_chats,
        as_neighbours,
    ],
)
def test_recomputing_lost_shuffle_output_preserves_results(spark, operator):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().shuffleServerId()
    result = operator(
        materialize_to_parquet(
            make_documents_df(spark, edge_case_rows(), n_partitions=4)
        )
    )
    first_shuffle_id = spark._jsc.sc().newShuffleId()
    expected = sorted_rows(result.collect())
    shuffle_ids = list(
        filter(
            tracker.containsShuffle,
            range(first_shuffle_id, spark._jsc.sc().newShuffleId()),
        )
    )

    for shuffle_id in shuffle_ids:
        for map_index in range(0, tracker.getNumAvailableOutputs(shuffle_id), 2):
            tracker.unregisterMapOutput(shuffle_id, map_index, block_manager_id)
    n_remaining_outputs = sum(map(tracker.getNumAvailableOutputs, shuffle_ids))
    assert sorted_rows(result.collect()) == expected
    assert sum(map(tracker.getNumAvailableOutputs, shuffle_ids)) > n_remaining_outputs
