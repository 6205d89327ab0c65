"""Test SimHash fingerprints and near-duplicate groups against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import (
    edge_case_rows,
    make_documents_df,
    sorted_rows,
    generate_text,
)
from txnsieve.llm import simhash
from txnsieve.llm.components import component_roots
from txnsieve.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    linked_fingerprints,
    near_duplicate_groups,
)
from txnsieve.operators import skew
from txnsieve.session import session_setting


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bits = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )
    return bits - (bits >> 63 << 64)


def reference_component_roots(fingerprints, radius=3):
    values = np.unique(np.array(fingerprints, np.int64))
    adjacency = np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= radius
    roots = values
    while (
        (next_roots := np.where(adjacency, roots, roots.max()).min(axis=1)) != roots
    ).any():
        roots = next_roots
    return dict(zip(values.tolist(), roots.tolist()))


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_differences_within_hamming_radius(radius):
    masks = covering_masks(radius)
    refined_masks = covering_masks(radius, masks[0])
    assert len(masks) == 2 ** (radius + 1) - 1
    for bits in combinations(range(64), radius):
        difference = sum(1 << bit for bit in bits)
        assert any(not mask & difference for mask in masks)
        assert masks[0] & difference or any(
            not mask & difference for mask in refined_masks
        )


def test_groups_match_brute_force_and_dedup_keeps_one_row_per_group(spark):
    base_text = generate_text(7, 900)
    near_duplicates = [
        (300 + n, f"{base_text} {generate_text(n, n % 5)}") for n in range(25)
    ]
    rows = [
        *edge_case_rows(),
        *near_duplicates,
        (400, base_text.replace("ta", "TA")),
        (None, generate_text(77, 50)),
        (100, "other text"),
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = reference_component_roots(fingerprints)
    ids_by_root = {}
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        ids_by_root.setdefault(roots[fingerprint], set()).add(doc_id)
    canonical_ids = {
        root: min(ids - {None}, default=None) for root, ids in ids_by_root.items()
    }
    assert len(canonical_ids) < len(roots)

    docs = make_documents_df(spark, rows)
    expected = [
        (doc_id, value, canonical_ids[roots[value]])
        for (doc_id, _), value in zip(rows, fingerprints)
    ]
    assert sorted_rows(near_duplicate_groups(docs).collect()) == sorted_rows(expected)
    deduped_rows = drop_near_duplicates(docs).collect()
    assert set(deduped_rows) <= set(docs.collect())
    assert sorted((row.doc_id for row in deduped_rows), key=str) == sorted(
        canonical_ids.values(), key=str
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "MAX_BUCKET", 12)
    rng = random.Random(0)
    values = {
        -77 ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(2, 6)))
        for _ in range(900)
    }
    fingerprints = spark.createDataFrame(pa.table({"fingerprint": list(values)}))
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 50):
        actual = dict(component_roots(linked_fingerprints(fingerprints, 3)).collect())
    assert actual == {
        node: root
        for node, root in reference_component_roots(list(values)).items()
        if node != root
    }


def test_connected_components_with_long_chain_and_salted_hub(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20)
    chain = random.Random(1).sample(range(24), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 500)),
        (900, 900),
    ]
    actual = dict(
        component_roots(
            spark.createDataFrame(edges, "node bigint, other bigint")
        ).collect()
    )
    assert actual == dict.fromkeys(range(1, 24), 0) | dict.fromkeys(
        range(401, 501), 400
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
