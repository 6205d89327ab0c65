"""Check incremental token counts against fully re-encoding the edited text."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edge_case_rows,
    make_documents_df,
    sorted_rows,
    generate_text,
)
from txnsieve.llm.token_counts import (
    SEGMENT,
    SegmentTree,
    apply_edits,
    attach_edits,
    index_tokens,
)

EDIT_SCHEMA = "doc_id bigint, edit_no int, start bigint, end bigint, replacement string"
SNIPPETS = st.sampled_from(
    [
        "",
        " ",
        "\n\n",
        "'s",
        "s",
        " ",
        "<|endoftext|>",
        *EDGE_CASE_TEXTS[1:9],
        generate_text(0, 70),
    ]
)


@given(
    st.lists(SNIPPETS, max_size=8),
    st.lists(st.tuples(st.floats(0, 1), st.integers(0, 300), SNIPPETS), max_size=8),
)
@settings(deadline=None, max_examples=300, database=None)
def test_segment_tree_stays_consistent_after_arbitrary_edits(
    encoder, token_ids, snippets, edits
):
    text = "".join(snippets)
    segments = SEGMENT.findall(text)
    tree = SegmentTree.over(
        np.array(list(map(len, segments))), np.array(list(map(encoder.count, segments)))
    )
    for start_fraction, length, replacement in edits:
        start = int(start_fraction * len(text))
        end = min(start + length, len(text))
        tree.edit(text, start, end, replacement, encoder.count)
        text = text[:start] + replacement + text[end:]
        assert (tree.chars[1], tree.tokens[1]) == (len(text), len(token_ids(text)))
        assert (
            tree.tokens[1 : len(tree.tokens) // 2]
            == tree.tokens[2::2] + tree.tokens[3::2]
        ).all()


def test_token_count_is_correct_for_edits_near_segment_boundary(encoder, token_ids):
    text = generate_text(4, 40)
    segments = SEGMENT.findall(text)
    for start in range(len(segments[0]) - 3, len(segments[0]) + 3):
        for length, replacement in [(0, " "), (0, "x"), (1, ""), (1, "\n"), (2, "'ll")]:
            tree = SegmentTree.over(
                np.array(list(map(len, segments))),
                np.array(list(map(encoder.count, segments))),
            )
            tree.edit(text, start, start + length, replacement, encoder.count)
            assert tree.tokens[1] == len(
                token_ids(text[:start] + replacement + text[start + length :])
            )


def test_stored_index_is_updated_incrementally(spark, token_ids, tmp_path):
    rows = edge_case_rows()
    index_tokens(make_documents_df(spark, rows)).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    edge_case_edits = [
        (2, 0, 3, None),
        (1, 10**9, None, " end"),
        (3, None, 5, "ignored"),
        *[(4, -5, -9, "A ")] * 2,
    ]
    edits_df = spark.createDataFrame(
        [(doc_id, *edit) for doc_id in range(-3, 30) for edit in edge_case_edits],
        EDIT_SCHEMA,
    )
    results = apply_edits(attach_edits(index_df, edits_df)).drop("tree").collect()

    expected = []
    for doc_id, text in rows:
        edited = "A A " + f"{text or ''} end"[3:] if doc_id in range(-3, 30) else text
        expected.append((doc_id, edited, len(token_ids(edited)), len(token_ids(text))))
    assert sorted_rows(row[:4] for row in results) == sorted_rows(expected)
    assert max(results, key=lambda row: len(row.text)).reencoded_chars < 600


def test_empty_input_returns_no_rows(spark):
    edits_df = spark.createDataFrame([], EDIT_SCHEMA)
    assert (
        apply_edits(
            attach_edits(index_tokens(make_documents_df(spark, [])), edits_df)
        ).collect()
        == []
    )
