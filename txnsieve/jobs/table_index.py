"""Build and search the index used to retrieve relevant tables for a question.

Each table in the result database gets a metadata card with its description, columns and most common values. Those
values and its id patterns are also indexed as keywords, because embeddings cannot link a merchant name or ``TXN123``
to a table.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnsieve.functions.expressions import array_literal
from txnsieve.operators.embedding import fill_embeddings, fit_word_vectors
from txnsieve.operators.questions import SUBJECTS
from txnsieve.operators.reports import column_values
from txnsieve.operators.similarity import nearest_tables
from txnsieve.operators.skew import join_lookup
from txnsieve.schemas import TRANSACTION_FIELDS
from txnsieve.scratch import checkpoint_dataframe
from txnsieve.sinks.tables import Table

INDEX_SCHEMA = (
    "table_id bigint, card_name string, card_text string, keywords array<string>, embedding array<float>, "
    "is_embedded_here boolean"
)
MAX_DESCRIPTION_VALUES = 5
MAX_KEYWORD_VALUES = 500
# Matches a digit-masked id or a word of at least four letters.
KEYWORD_PATTERN = r"\p{L}++#|\p{L}{4,}"
ID_KEYWORD = "txn#"


def full_card_text() -> Column:
    """Concatenate a card's name and text."""
    return F.concat_ws(" ", "card_name", "card_text")


def _mask_digits(text: Column | str) -> Column:
    """Replace each run of digits with # so that ids of the same format normalize to one value."""
    return F.regexp_replace(text, r"\d+", "#")


def _extract_keywords(text: Column | str) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(_mask_digits(text)), F.lit(KEYWORD_PATTERN), 0)
    )


def build_table_card(table_name: str, df: DataFrame) -> DataFrame:
    """Build a table's card in a single scan. Its id is negative to avoid collisions with catalogue ids."""
    is_result_table = set(TRANSACTION_FIELDS) <= set(df.columns)
    description = f"Flagged {', '.join(SUBJECTS)}. " if is_result_table else ""
    header = (
        f"{description}Columns: {', '.join(map(' '.join, df.dtypes))}. Common values: "
    )
    base_keywords = array_literal(
        [*SUBJECTS, ID_KEYWORD] if is_result_table else [], "string"
    )

    string_positions = [
        position_no
        for position_no, (_, dtype) in enumerate(df.dtypes, start=1)
        if dtype == "string"
    ]
    values_df = column_values(df).filter(
        F.col("position_no").isin(string_positions) & F.col("value").isNotNull()
    )
    rank_no = F.row_number().over(
        Window.partitionBy("position_no").orderBy(F.desc("count"), "value")
    )
    ranked_df = (
        values_df.groupBy("position_no", _mask_digits("value").alias("value"))
        .count()
        .withColumn("rank_no", rank_no)
    )
    top_values = F.sort_array(
        F.collect_list(F.struct("position_no", "rank_no", "value"))
    )
    description_values = F.filter(
        top_values, lambda entry: entry["rank_no"] <= MAX_DESCRIPTION_VALUES
    )
    return ranked_df.filter(F.col("rank_no") <= MAX_KEYWORD_VALUES).agg(
        (-1 - F.shiftrightunsigned(F.xxhash64(F.lit(table_name)), 12)).alias(
            "table_id"
        ),
        F.lit(table_name).alias("card_name"),
        F.concat(F.lit(header), F.array_join(description_values["value"], ", ")).alias(
            "card_text"
        ),
        F.array_union(
            base_keywords, _extract_keywords(F.array_join(top_values["value"], " "))
        ).alias("keywords"),
    )


def build_table_index(
    tables: Mapping[str, DataFrame], catalogue_df: DataFrame, index_table: Table
) -> None:
    """Write a card with a description and an embedding for each of a database's ``tables`` and each catalogue entry.

    Catalogue entries without a description fall back to their name. Valid embeddings are kept and used to fit
    the word vectors that generate the missing ones.
    """
    catalogue_cards_df = catalogue_df.withColumns(
        {
            "card_text": F.coalesce("card_text", F.translate("card_name", "_", " ")),
            "keywords": array_literal([], "string"),
        }
    )
    table_card_dfs = (
        checkpoint_dataframe(build_table_card(name, df)) for name, df in tables.items()
    )
    cards_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        table_card_dfs,
        catalogue_cards_df,
    )
    index_table.append(
        fill_embeddings(
            cards_df,
            "table_id",
            full_card_text(),
            fit_word_vectors(catalogue_df, full_card_text()),
        )
    )


def find_tables(questions_df: DataFrame, index_df: DataFrame, k: int = 3) -> DataFrame:
    """Return ``question_id`` and the names of its top k ``tables``, ranked by keyword matches, then by similarity.

    Questions without a valid embedding are embedded from their text. Questions with no match are omitted.
    """
    keywords_df = checkpoint_dataframe(
        index_df.select("card_name", F.explode("keywords").alias("keyword"))
    )
    query_terms_df = questions_df.select(
        "question_id", F.explode(_extract_keywords("question")).alias("keyword")
    )
    matched_terms_df = join_lookup(query_terms_df, keywords_df, ["keyword"])
    keyword_ranks_df = matched_terms_df.groupBy("question_id", "card_name").agg(
        (-F.count("*")).alias("rank_no")
    )
    word_vectors = fit_word_vectors(
        index_df.filter(~F.col("is_embedded_here")), full_card_text()
    )
    nearest_df = nearest_tables(
        fill_embeddings(questions_df, "question_id", F.col("question"), word_vectors),
        index_df,
        k,
    )
    ranked_names = F.sort_array(F.collect_list(F.struct("rank_no", "card_name")))[
        "card_name"
    ]
    matches_df = keyword_ranks_df.union(nearest_df.select(*keyword_ranks_df.columns))
    return matches_df.groupBy("question_id").agg(
        F.slice(F.array_distinct(ranked_names), 1, k).alias("tables")
    )
