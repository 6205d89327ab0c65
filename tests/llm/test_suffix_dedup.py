"""Check suffix ordering against a naive sort, and removed bytes against a brute-force window lookup."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    edge_case_rows,
    make_documents_df,
    sorted_rows,
    generate_text,
)
from txnsieve.llm import excerpts, frames, suffix_dedup, suffix_sort
from txnsieve.llm.suffix_dedup import find_repeats, remove_repeats

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 20, b"\0" * 37, b"abcde" * 31]),
    max_size=12,
)


@given(REPETITIVE_BYTES.map(b"".join), st.sampled_from([None, 50]))
@settings(deadline=None, max_examples=150, database=None)
def test_buckets_form_the_suffix_array(data, depth):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_sort, "BUCKET_SUFFIXES", 64)
        buckets = suffix_sort.iter_sorted_buckets(
            np.frombuffer(data, np.uint8), np.arange(len(data)), depth
        )
        order = [start for bucket in buckets for start in bucket.tolist()]
    assert sorted(order) == list(range(len(data)))
    assert [data[start:][:depth] for start in order] == sorted(
        data[start:][:depth] for start in range(len(data))
    )


def reference_find_repeats(rows, window=50):
    first_doc_by_window = {}
    for doc_id, data in sorted(
        (doc_id, text.encode()) for doc_id, text in rows if doc_id is not None and text
    ):
        for start in range(len(data) - window + 1):
            first_doc_by_window.setdefault(data[start : start + window], doc_id)
    for doc_id, text in rows:
        data = (text or "").encode()
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - window + 1 if doc_id is not None else 0):
            if first_doc_by_window[data[start : start + window]] < doc_id:
                repeat_mask[start : start + window] = b"x" * window
        kept_bytes = bytes(
            byte for byte, is_repeat in zip(data, repeat_mask) if not is_repeat
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"x+", repeat_mask)
        ], kept_bytes


def run_find_repeats(spark, rows, window=50, n_partitions=8):
    results = find_repeats(
        make_documents_df(spark, rows, n_partitions), window
    ).collect()
    return sorted_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in results
    )


def make_overlapping_texts(n_docs):
    """Yield documents built from substrings of one source text; about a third also share a fixed passage."""
    rng = random.Random(3)
    source = generate_text(50, 1500)
    for doc_id in rng.sample(range(1000, 5000), n_docs):
        parts = [
            source[(start := rng.randrange(len(source))) : start + rng.randint(30, 120)]
            for _ in range(3)
        ]
        yield doc_id, generate_text(doc_id, 4).join(
            [*parts, generate_text(51, 60) * (doc_id % 3 == 0)]
        )


@pytest.mark.parametrize("window", [50, 9])
def test_removed_bytes_match_brute_force_reference(spark, window):
    text_50 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ)!@#$%^&*(-=+_"
    boundary_texts = [
        text_50,
        text_50[:49],
        text_50[:25],
        text_50[25:],
        f"<{text_50}>",
        "a" * 200,
        generate_text(60, 30) * 3,
        generate_text(60, 30) * 2,
    ]
    rows = [
        *edge_case_rows(),
        *enumerate(boundary_texts, start=200),
        (204, "another text under one id"),
        *make_overlapping_texts(60),
    ]
    assert run_find_repeats(spark, rows, window) == sorted_rows(
        reference_find_repeats(rows, window)
    )


@pytest.mark.parametrize("max_tasks", [frames.MAX_TASKS, 2])
def test_hot_anchors_multi_hop_shuffle_and_small_tiles_do_not_affect_results(
    spark, monkeypatch, max_tasks
):
    monkeypatch.setattr(frames, "MAX_TASKS", max_tasks)
    for name, value in {
        "SHARD_BYTES": 2000,
        "HOT_EXCERPTS": 4,
        "HOT_SAMPLE_SHARE": 1.0,
    }.items():
        monkeypatch.setattr(suffix_dedup, name, value)
    for name, value in {
        "FAN_OUT": 8,
        "TILE_WINDOWS": 777,
        "EXCERPTS_PER_LOAD": 300,
    }.items():
        monkeypatch.setattr(excerpts, name, value)
    rows = list(make_overlapping_texts(150))
    assert run_find_repeats(spark, rows, n_partitions=3) == sorted_rows(
        reference_find_repeats(rows)
    )


def test_excerpts_are_deduplicated_before_shuffle():
    texts = [generate_text(1, 200)] * 50 + ["ab" * 5000]
    docs = pa.record_batch(
        {"doc_id": range(len(texts)), "checksum": [0] * len(texts), "text": texts}
    )
    [excerpt_batch] = excerpts.cut(
        [docs], excerpts.RoutingConfig(50, 12, 8, np.empty(0, np.int64))
    )
    deduplicated = excerpts.fold(excerpts.addressed(excerpt_batch, 8), 8)
    assert sum(map(len, deduplicated["text"].to_pylist())) < 5 * len(texts[0].encode())


def test_remove_repeats_preserves_valid_utf8_and_other_columns(spark):
    shared = "x" * 60
    docs_df = make_documents_df(
        spark, [(1, f"ä{shared}ä"), (2, f"on Ĥ{shared}ö off"), (3, None), (4, shared)]
    )
    results = remove_repeats(docs_df).orderBy("doc_id").collect()
    assert [row.text for row in results] == [f"ä{shared}ä", "on  off", None, ""]
    assert [row[2:] for row in results] == [row[2:] for row in docs_df.collect()]


def test_empty_input_returns_no_rows(spark):
    assert run_find_repeats(spark, []) == []
