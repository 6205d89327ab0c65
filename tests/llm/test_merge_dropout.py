"""Test segmentation against SentencePiece and verify lossless round trips."""

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edge_case_rows,
    make_documents_df,
    sorted_rows,
    generate_text,
)
from txnsieve.llm import merge_dropout
from txnsieve.llm.byte_bpe import tokenizer_file
from txnsieve.llm.merge_dropout import PieceModel, decode_pieces, encode_pieces

TEXTS = st.lists(
    st.sampled_from([" ", "    ", "\n", "the", "ing", "▁", "é", "🙂"])
    | st.text(max_size=4)
).map("".join)


@pytest.fixture(scope="module")
def model():
    return PieceModel()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_file(merge_dropout.DEFAULT_FILE)
    )


def encode(model, texts, dropout):
    return model.encode(pa.array(texts, pa.string()), np.arange(len(texts)), dropout)


@given(st.lists(TEXTS, min_size=1, max_size=3), st.sampled_from([0.1, 0.5, 1.0]))
@settings(deadline=None, max_examples=200, database=None)
def test_encoding_round_trips_and_matches_sentencepiece_without_dropout(
    model, library, texts, dropout
):
    ids = encode(model, texts, dropout)
    assert (
        model.decode(ids).to_pylist()
        == [library.decode(text_ids) for text_ids in ids.to_pylist()]
        == texts
    )
    sanitized_texts = [text.replace("▁", "_") for text in texts]
    assert encode(model, sanitized_texts, 0).to_pylist() == library.encode(
        sanitized_texts
    )


@pytest.mark.parametrize("dropout", [0, 0.3])
def test_matrix_encoding_matches_heap_encoding_with_small_chunks(
    model, library, monkeypatch, dropout
):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        generate_text(1, 2000),
        generate_text(2, 300).replace(" ", ""),
    ]
    baseline_ids = encode(model, texts, dropout)
    monkeypatch.setattr(merge_dropout, "RUN_WIDTHS", (1,))
    monkeypatch.setattr(merge_dropout, "CHUNK_LENGTH", 37)
    assert encode(model, texts, dropout) == baseline_ids
    assert (baseline_ids.to_pylist() == library.encode(texts)) == (dropout == 0)


def test_single_merge_is_skipped_at_dropout_rate(model):
    lengths = [len(ids) for ids in encode(model, ["a"] * 20_000, 0.1).to_pylist()]
    assert lengths.count(2) / len(lengths) == pytest.approx(0.1, abs=0.01)


def test_encoding_is_deterministic_per_seed_and_round_trips_all_rows(spark):
    def run_round_trip(seed, n_partitions):
        encoded = encode_pieces(
            make_documents_df(spark, edge_case_rows(), n_partitions), seed=seed
        )
        return sorted_rows(
            decode_pieces(encoded).select("doc_id", "text", "decoded", "ids").collect()
        )

    baseline = run_round_trip(1, 1)
    assert len(baseline) == len(edge_case_rows()) and all(
        decoded == (text or "") for _, text, decoded, _ in baseline
    )
    assert baseline == run_round_trip(1, 5) != run_round_trip(2, 5)


def test_decoding_handles_null_special_and_invalid_ids(spark, library):
    word_ids = library.encode("word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [(None,), ([],), ([1, *word_ids, None, -4, 10**6, 2],), ([lead_byte_id],)]
    encoded = spark.createDataFrame(rows, "ids array<int>")
    assert [row.decoded for row in decode_pieces(encoded).collect()] == [
        "",
        "",
        "word",
        "�",
    ]


def test_empty_input_returns_no_rows(spark):
    assert decode_pieces(encode_pieces(make_documents_df(spark, []))).collect() == []
