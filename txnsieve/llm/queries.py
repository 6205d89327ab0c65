"""Predefined queries over the corpus tables, each taking a Spark session and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsieve.llm import (
    chat,
    classifier,
    knn_join,
    merge_dropout,
    packing,
    quality_rules,
    sharding,
    simhash,
)
from txnsieve.llm.arrays import null_to_empty
from txnsieve.llm.suffix_dedup import find_repeats
from txnsieve.sources.tables import get_table_path

QUANTIZATION_SCALE = 1024
QUERY_STRIDE = 100
N_NEIGHBOURS = 10
N_SHARDS = 8
N_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``embeddings`` or ``conversations`` table."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def repetition_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word counts and repetition coverage, and whether it passes the quality rules."""
    return quality_rules.measure_quality(read_corpus_table(spark, sf_dir, "documents"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 100, return the top 10 others by quantized inner product."""
    vectors = knn_join.quantize_embeddings(
        read_corpus_table(spark, sf_dir, "embeddings"), QUANTIZATION_SCALE
    )
    return knn_join.top_k_join(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors, N_NEIGHBOURS
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum of its token ids."""
    pieces = packing.pack_documents(read_corpus_table(spark, sf_dir, "documents"))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a slot in one of eight shards balanced by byte size.

    ``grown_shard`` is null, since adding a shard would move every shard boundary.
    """
    docs = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    return sharding.assign_shards(docs, N_SHARDS).select(
        "doc_id",
        "size",
        F.crc32(null_to_empty(F.col("text"))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, sf_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the held-out test fold (one of five)."""
    return F.crc32(F.col("doc_id").cast("string")) % N_FOLDS == 0


def trained_quality_model(
    spark: SparkSession, data_dir: str
) -> classifier.QualityModel:
    """Train the quality classifier on the labelled documents in ``data_dir``, excluding the held-out fold."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return classifier.fit_quality_model(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    model = trained_quality_model(spark, sf_dir)
    scored = classifier.score_documents(
        read_corpus_table(spark, sf_dir, "documents"), model
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how much of each document duplicates an earlier one, with a digest of the deduplicated text."""
    return find_repeats(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def sampled_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's piece ids under BPE-dropout, and whether they round-trip to the original text."""
    docs = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    return merge_dropout.decode_pieces(merge_dropout.encode_pieces(docs)).select(
        "doc_id",
        "ids",
        F.size("ids").cast("bigint").alias("n_pieces"),
        (F.col("decoded") == null_to_empty(F.col("text"))).alias("is_lossless"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then compute digests of the turns and loss-mask text extracted from the result."""
    conversations = chat.assemble_conversations(chat.format_fragments(turns))
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return conversations.withColumn(
        "turns", chat.parse_turns(F.col("formatted"))
    ).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
