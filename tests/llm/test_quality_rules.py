"""Test repetition coverage metrics against a pure-Python reference implementation."""

import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    edge_case_rows,
    make_documents_df,
    sorted_rows,
    generate_text,
)
from txnsieve.llm.quality_rules import (
    NGRAM_LIMITS,
    apply_quality_rules,
    measure_quality,
)


def reference_quality_metrics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    n_chars = sum(map(len, words))

    def find_repeated_positions(n):
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        counts = Counter(ngrams)
        return {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(n)
        }

    line_counts = Counter(line for line in text.split("\n") if line.encode().split())
    dup_line_chars = sum(
        (n - 1) * len(re.sub(r"[\x20\x09-\x0D]", "", line))
        for line, n in line_counts.items()
    )
    ngram_ratios = [
        chars / max(n_chars, 1)
        for chars in (
            sum(len(words[i]) for i in find_repeated_positions(n)) for n in NGRAM_LIMITS
        )
    ]
    dup_line_ratio = dup_line_chars / max(n_chars, 1)
    n_repeated_words = len(find_repeated_positions(8))
    base_failed = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
    passed = (
        not base_failed
        and dup_line_ratio <= 0.2
        and all(map(float.__le__, ngram_ratios, NGRAM_LIMITS.values()))
    )
    n_symbols, n_dup_lines = len(
        re.findall(r"[#*$%&|<>]", text)
    ), line_counts.total() - len(line_counts)
    return (
        len(words),
        n_chars,
        n_symbols,
        n_dup_lines,
        n_repeated_words,
        base_failed,
        passed,
        dup_line_ratio,
        *ngram_ratios,
    )


def test_metrics_match_reference_implementation(spark):
    repetitive_texts = [
        f"{generate_text(seed, 60)} {generate_text(seed, 5 + seed)}\n{generate_text(seed, 9)}"
        for seed in range(25)
    ]
    rows = edge_case_rows() + list(
        enumerate(
            [*repetitive_texts, "la " * 500, "a b " * 4, "# $ <b> 5% | *&"], start=200
        )
    )
    actual = measure_quality(make_documents_df(spark, rows)).collect()
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )


@pytest.mark.parametrize(("n_other_words", "base_failed"), [(42, False), (41, True)])
def test_allows_at_most_thirty_percent_repeated_words(
    spark, n_other_words, base_failed
):
    repeated_phrase = "a b c d e f g h i"
    text = " ".join(
        [repeated_phrase, *(f"word{i}" for i in range(n_other_words)), repeated_phrase]
    )
    assert (
        measure_quality(make_documents_df(spark, [(1, text)])).first().base_failed
        == base_failed
    )


def test_rejects_short_repeats_missed_by_base_rules_and_preserves_columns(spark):
    repetitive_text = " ".join(f"buy cheap things right now {i}" for i in range(20))
    docs = make_documents_df(
        spark, [(1, repetitive_text), (2, generate_text(2, 300)), (3, None)]
    )
    assert not measure_quality(docs).filter("doc_id = 1").first().base_failed
    assert apply_quality_rules(docs).collect() == docs.filter("doc_id = 2").collect()


def test_empty_input_returns_no_rows(spark):
    assert measure_quality(make_documents_df(spark, [])).collect() == []
