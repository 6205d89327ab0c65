"""Test the built-in queries and the corpus pipeline on the sample tables."""

import zlib
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm import test_suffix_dedup
from tests.llm.corpus import edge_case_rows, make_documents_df, sorted_rows
from tests.llm.test_simhash import reference_fingerprint
from txnsieve.llm import queries
from txnsieve.llm.queries_sql import NEAREST_EMBEDDINGS
from txnsieve.scratch import materialize_to_parquet


@pytest.fixture(scope="module")
def texts(small_tables):
    table = pq.read_table(f"{small_tables}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


def test_nearest_embeddings_match_reference_sql(spark, medium_tables):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_tables}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(NEAREST_EMBEDDINGS).to_arrow_table()
    assert_same_rows(
        queries.nearest_embeddings(spark, medium_tables).toArrow(), expected
    )


def test_classifier_has_high_per_class_recall_on_held_out_documents(
    spark, medium_tables
):
    labels = queries.read_corpus_table(spark, medium_tables, "labels")
    scored = (
        queries.quality_scores(spark, medium_tables).join(labels, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    for quality in (0, 1):
        is_correct = [
            row.predicted == quality
            for row in scored
            if row.held_out and row.quality == quality
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0


def test_deduplicated_text_digests_match_reference(spark, small_tables, texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_bytes),
            len(spans),
            sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped_bytes in test_suffix_dedup.reference_find_repeats(
            texts.items()
        )
    ]
    assert sorted_rows(
        queries.repeated_passages(spark, small_tables).collect()
    ) == sorted_rows(expected)


def test_fingerprints_are_formatted_as_sixteen_hex_digits(spark, small_tables, texts):
    actual = {
        row.doc_id: row.fingerprint
        for row in queries.simhash_components(spark, small_tables).collect()
    }
    assert actual == {
        doc_id: f"{reference_fingerprint(text) % 2**64:016x}"
        for doc_id, text in texts.items()
    }


def test_checksums_of_sharded_texts_and_packed_pieces(
    spark, small_tables, texts, token_ids
):
    actual = {
        row.doc_id: row.text_crc32
        for row in queries.balanced_shards(spark, small_tables).collect()
    }
    assert actual == {
        doc_id: zlib.crc32(text.encode()) for doc_id, text in texts.items()
    }
    for piece in queries.packed_pieces(spark, small_tables).collect():
        ids = [*token_ids(texts[piece.doc_id]), 2][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(
            b"".join(token.to_bytes(4, "little") for token in ids)
        )


def test_every_document_is_scored_and_segmented_losslessly(spark, small_tables, texts):
    assert queries.repetition_quality(spark, small_tables).count() == len(texts)
    assert queries.sampled_pieces(spark, small_tables).filter(
        "is_lossless"
    ).count() == len(texts)


def test_stages_filter_and_deduplicate_injected_documents(spark, small_tables, texts):
    labels = queries.read_corpus_table(spark, small_tables, "labels")
    high_quality_ids = {row.doc_id for row in labels.filter("quality = 1").collect()}
    text_a, text_b, text_c = sorted(
        {texts[doc_id] for doc_id in high_quality_ids}, key=len
    )[-1:-20:-7]
    passage = text_a[:400]
    # Synthetic low-quality text, duplicates and a shared passage, built from three sample documents.
    injected_docs = {
        1001: text_a,
        1002: "again and again " * 40,
        1003: "*** ".join(text_b.split()),
        1004: text_a,
        1005: text_a.replace(" ", "  ", 5),
        1006: f"{text_b}\n{passage}",
        1007: text_c,
    }
    docs = make_documents_df(
        spark, [*injected_docs.items(), (1007, text_c), *edge_case_rows()]
    ).withColumn("n_chars", F.lit(0))
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, materialize_to_parquet(
            stage(spark, docs, small_tables)
        )
        assert docs.columns == columns
        ids_by_stage.append(
            sorted(row.doc_id - 1000 for row in docs.filter("doc_id > 1000").collect())
        )
    assert ids_by_stage == [
        [1, 3, 4, 5, 6, 7, 7],
        [1, 4, 5, 6, 7, 7],
        [1, 6, 7],
        [1, 6, 7],
    ]
    final_docs = {row.doc_id: row for row in docs.collect()}
    assert final_docs[1001].text == text_a and passage[:60] not in final_docs[1006].text
    assert all(row.n_chars == len(row.text) for row in final_docs.values())


def test_every_stage_handles_empty_input(spark, small_tables):
    for _, stage in corpus_pipeline.STAGES:
        assert materialize_to_parquet(
            stage(spark, make_documents_df(spark, []), small_tables)
        ).isEmpty()


def test_pipeline_packs_most_sample_documents(spark, small_tables, texts):
    pieces = corpus_pipeline.run(spark, small_tables).collect()
    assert 0.6 * len(texts) < len({piece.doc_id for piece in pieces}) < len(texts)
    assert max(piece.offset + piece.length for piece in pieces) == 1024
