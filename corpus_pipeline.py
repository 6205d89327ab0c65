"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve their input columns. Handling of null, empty and duplicate rows is defined by each stage's operator, and
every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsieve.llm.classifier import filter_by_model
from txnsieve.llm.frames import written_and_released
from txnsieve.llm.packing import assemble_sequences, pack_documents
from txnsieve.llm.quality_rules import apply_quality_rules
from txnsieve.llm.queries import read_corpus_table, trained_quality_model
from txnsieve.llm.simhash import drop_near_duplicates
from txnsieve.llm.suffix_dedup import remove_repeats
from txnsieve.session import build_session


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive, including those with null or empty text."""
    return apply_quality_rules(docs)


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter with a classifier trained on the labelled documents in ``sf_dir``. Null text is scored as empty."""
    return filter_by_model(docs, trained_quality_model(spark, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages also found in a document with a smaller id and recompute ``n_chars``. No rows are dropped."""
    deduped = remove_repeats(docs)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack their pieces into sequences. Null text yields only the end-of-document token."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written_and_released(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from ``spark-submit`` and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(
        run(build_session("corpus pipeline"), args.tables)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
