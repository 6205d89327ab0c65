"""Test token ids against the reference tokenizer and bin packing against a list-based implementation."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    edge_case_rows,
    make_documents_df,
    sorted_rows,
    generate_text,
)
from txnsieve.llm import frames, packing
from txnsieve.llm.byte_bpe import ByteBpe, tokenizer_file
from txnsieve.llm.packing import OpenBins, assemble_sequences, pack_documents

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x85",
    "\x1c",
    "'s",
    "'",
    "é",
    "a",
    "7",
    "<|endoftext|>",
    "<| |>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
    "".join
)


@given(st.lists(TEXTS, max_size=4))
@settings(deadline=None, max_examples=400, database=None)
def test_batch_encoding_matches_reference_tokenizer(encoder, token_ids, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        token_ids(text) for text in texts
    ]
    assert [encoder.count(text) for text in texts] == np.diff(offsets).tolist()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(tokenizer_file("word_bpe_49k.json"))


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
@settings(deadline=None, database=None)
def test_bitset_placement_matches_list_based_best_fit(lengths, max_open_bins):
    bins, capacities, n_bins = OpenBins(20, max_open_bins), [], 0
    for length in lengths:
        capacity = min(
            (capacity for capacity in capacities if capacity >= length), default=20
        )
        if capacity < 20:
            capacities.remove(capacity)
        else:
            n_bins += 1
            if len(capacities) == max_open_bins and length < 20:
                capacities.remove(min(capacities))
        capacities += [capacity - length] * (capacity > length)
        assert bins.place(length)[1] == 20 - capacity
        assert (bins.n_open, bins.n_bins) == (
            len(capacities),
            n_bins,
        ) and bins.n_open <= max_open_bins


def test_packs_every_token_once_without_gaps(spark, token_ids, monkeypatch):
    monkeypatch.setattr(packing, "DOCUMENTS_PER_STREAM", 20)
    rows = [
        *edge_case_rows(),
        (500, " a" * 1023),
        (501, " a" * 1024),
        (502, " a" * 2047),
    ]
    packed = pack_documents(make_documents_df(spark, rows))
    pieces, expected = packed.collect(), []
    for doc_id, text in rows:
        ids = np.array([*token_ids(text), 2], "<u4")
        bounds = [0, *range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)]
        expected += [
            (doc_id, i, start, end - start, ids[start:end].tobytes())
            for i, (start, end) in enumerate(zip(bounds, bounds[1:]))
        ]
    assert sorted_rows(piece[:5] for piece in pieces) == sorted_rows(expected)

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert max(map(len, sequences.values())) == 4 * 1024
    assert sum(map(len, sequences.values())) == sum(len(piece.ids) for piece in pieces)
    assert all(
        sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)
        for piece in pieces
    )


def test_packing_is_near_optimal_and_independent_of_partitioning(spark):
    rows = [(seed, generate_text(seed, 10 + seed * 37 % 300)) for seed in range(600)]
    baseline, repartitioned = (
        sorted_rows(
            pack_documents(make_documents_df(spark, rows, n)).drop("ids").collect()
        )
        for n in (1, 7)
    )
    assert baseline == repartitioned
    assert len({row[4] for row in baseline}) <= 1.05 * math.ceil(
        sum(row[3] for row in baseline) / 1024
    )


def test_streams_in_same_task_are_packed_independently(spark, monkeypatch):
    monkeypatch.setattr(packing, "DOCUMENTS_PER_STREAM", 5)
    docs = make_documents_df(spark, edge_case_rows())
    expected = pack_documents(docs).collect()
    monkeypatch.setattr(frames, "MAX_TASKS", 3)
    actual = pack_documents(docs).withColumn("task", F.spark_partition_id()).collect()
    assert {piece.task for piece in actual} == {0, 1, 2}
    assert sorted_rows(piece[:-1] for piece in actual) == sorted_rows(expected)


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(make_documents_df(spark, [])).collect() == []
