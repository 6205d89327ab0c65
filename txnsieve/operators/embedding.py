"""Embed new text in the catalogue's vector space without calling an embedding service.

The catalogue's cards already pair text with embeddings. A word's vector is based on the mean normalised embedding of
the cards that contain it, and a text's embedding is the sum of its word vectors. Words common to unrelated cards
average out to low-norm vectors, so they contribute little.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnsieve.operators.similarity import is_valid_embedding


def _explode_tokens(text: Column) -> Column:
    """Explode text into distinct lowercase tokens, stripping a trailing "s" to normalise plurals."""
    stemmed = F.regexp_replace(F.lower(text), r"s(?!\p{L})", "")
    return F.explode(
        F.array_distinct(F.regexp_extract_all(stemmed, F.lit(r"\p{L}+"), 0))
    )


def fit_word_vectors(cards_df: DataFrame, text: Column) -> DataFrame:
    """Learn word vectors from cards with a valid embedding, as rows of ``word``, ``dimension`` and ``value``."""
    norm = F.sqrt(
        F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    )
    means_df = (
        cards_df.filter(is_valid_embedding(F.col("embedding")))
        .select("embedding", norm.alias("length"), _explode_tokens(text).alias("word"))
        .select("word", "length", F.posexplode("embedding").alias("dimension", "entry"))
        .groupBy("word", "dimension")
        .agg(
            (F.sum(F.col("entry") / F.col("length")) / (F.count("*") + 1)).alias(
                "value"
            )
        )
    )
    squared_norm = F.sum(F.pow("value", 2)).over(Window.partitionBy("word"))
    return means_df.withColumn("value", F.col("value") * squared_norm)


def fill_embeddings(
    df: DataFrame, key: str, text: Column, word_vectors_df: DataFrame
) -> DataFrame:
    """Replace invalid embeddings with ones computed from ``text``, or null if all its words are out of vocabulary.

    ``key`` must uniquely identify a row. The added ``is_embedded_here`` column flags rows with a new embedding.
    """
    is_valid = is_valid_embedding(F.col("embedding"))
    embeddings_df = (
        df.filter(~is_valid)
        .select(key, _explode_tokens(text).alias("word"))
        .join(word_vectors_df, "word")
        .groupBy(key, "dimension")
        .agg(F.sum("value").cast("float").alias("value"))
        .groupBy(key)
        .agg(
            F.array_sort(F.collect_list(F.struct("dimension", "value")))["value"].alias(
                "new_embedding"
            )
        )
    )
    updated_columns = {
        "embedding": F.when(is_valid, F.col("embedding")).otherwise(
            F.col("new_embedding")
        ),
        "is_embedded_here": F.col("new_embedding").isNotNull(),
    }
    return (
        df.join(embeddings_df, key, "left")
        .withColumns(updated_columns)
        .drop("new_embedding")
    )
