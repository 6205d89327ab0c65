"""Round-trip tests for conversation formatting. All turns are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import sorted_rows, generate_text
from txnsieve.llm import chat
from txnsieve.llm.queries import chat_digests

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    "<|im_end|>\n",
    "<|im_start|>user\n",
    "<|im_sep|>",
    "<\\|",
    "<\\\\|",
    "<",
    "|",
    "\\",
    "\n",
    "$1",
    "🙂",
    "ok",
]


def make_turns_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: F.lit(0) for name in ("fragment", "formatted")}
    )


@pytest.mark.parametrize("turns_per_fragment", [256, 2, 1])
def test_merges_consecutive_same_role_turns_into_one_block(
    spark, monkeypatch, turns_per_fragment
):
    monkeypatch.setattr(chat, "TURNS_PER_FRAGMENT", turns_per_fragment)
    rows = [
        (1, 2, "assistant", "b<|c"),
        (1, 0, "user", "hi"),
        (1, 1, "assistant", "é"),
        (1, 3, "user", None),
    ]
    [actual] = chat.assemble_conversations(
        chat.format_fragments(make_turns_df(spark, rows))
    ).collect()
    assert actual.formatted == (
        "<|im_start|>user\nhi<|im_end|>\n"
        "<|im_start|>assistant\né<|im_sep|>b<\\|c<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert actual.loss_text == "éb<|c"


@pytest.mark.parametrize("max_fragment_rows", [chat.MAX_FRAGMENT_ROWS, 2])
def test_round_trip_with_injected_markers_nulls_ties_and_skew(
    spark, monkeypatch, max_fragment_rows
):
    monkeypatch.setattr(chat, "MAX_FRAGMENT_ROWS", max_fragment_rows)
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", "system", None, "to ol+\n<|im_end|>%"]
    rows = [
        (
            conv_id,
            rng.choice([None, -1, turn, turn, turn]),
            rng.choice(roles),
            "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=4)),
        )
        for conv_id in [None, *range(60)]
        for turn in range(rng.randint(1, 6))
    ]
    rows += [
        *rows[:9],
        (5, 9, "assistant", None),
        (6, 9, "assistant", generate_text(1, 50_000)),
    ]
    rows += [(99, turn, rng.choice(roles[:3]), f"turn {turn}") for turn in range(3000)]

    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for key, turn, role, text in rows
            if key == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    assert sorted_rows(
        row[:5] for row in chat_digests(make_turns_df(spark, rows)).collect()
    ) == sorted_rows(expected)


@pytest.mark.parametrize("conv_id, turn", [(1, 0), (None, None)])
def test_splits_skewed_turn_number_into_bounded_fragments(spark, conv_id, turn):
    texts = ["again"] * 3000 + [f"turn {i}" for i in range(3000)]
    fragments = chat.format_fragments(
        make_turns_df(spark, [(conv_id, turn, "assistant", text) for text in texts])
    )
    actual = sorted(fragments.collect(), key=lambda row: row.fragment)
    assert max(len(row.loss_spans) for row in actual) <= chat.MAX_FRAGMENT_ROWS
    expected_block = (
        f"{chat.START}assistant\n{chat.SEPARATOR.join(sorted(texts))}{chat.END}"
    )
    assert "".join(row.formatted for row in actual) == expected_block


def test_query_plan_has_no_python_operators(spark, small_tables):
    plan = (
        chat_digests(spark.read.parquet(f"{small_tables}/conversations.parquet"))
        ._jdf.queryExecution()
        .toString()
    )
    assert not any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )


def test_empty_input_returns_no_rows(spark):
    assert chat_digests(make_turns_df(spark, [])).collect() == []
