"""Small synthetic corpora for testing the corpus operators."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r\x0b\x0c ",
    "one",
    "Two Words",
    "  padded  with   spaces \n\n",
    "no break here   \x85 \x1c x　 \n y",
    "ÄÖÜ İ ß é́ 日本語のテキスト 🙂🙂 \x00 nul",
    "it's <|endoftext|> we'll <| |> <s> </s> 12345 ... !!",
    "a" * 3000,
    " " * 700 + "x",
    "same line\nsame line\n \n \nsame line \nsame line\r\nsame line",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "spans",
    "checksum",
    "kept",
    "score",
    "fingerprint",
    "found",
    "place",
    "range",
    "label",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate lines of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = [
        "ta",
        "né",
        "ri",
        "os",
        "un",
        "be",
        "lü",
        "ka",
        "the",
        "ing",
        "mo",
        "sch",
        "e",
        "a",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + (".\n" if rng.random() < 0.08 else " ") for word in words
    ).strip()


def make_documents_df(
    spark: SparkSession,
    rows: list[tuple[int | None, str | None]],
    n_partitions: int = 3,
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, plus columns that collide with the operators' internal names."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    return (
        spark.createDataFrame(table)
        .repartition(n_partitions)
        .withColumns(extra_columns)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with edge-case texts, a very long text, duplicate texts and rows, and null and negative ids."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 40_000),
        *(generate_text(seed, 20 + 7 * seed) for seed in range(30)),
        generate_text(5, 55),
    ]
    return [
        *enumerate(texts, start=-3),
        (100, generate_text(100, 60)),
        (100, generate_text(100, 60)),
        (None, generate_text(3, 41)),
    ]


def sorted_rows(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
