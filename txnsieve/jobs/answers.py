"""Batch question answering over the stored transactions.

Each question translates to its own SQL statement (:mod:`txnsieve.operators.questions`), but running them separately
would scan the table once per question. Instead, the distinct requests for each intent are joined to the rows matching
their targets, which gives the same results in a fixed number of scans. Intents with no requests need no scan.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnsieve.jobs.table_index import find_tables
from txnsieve.operators.questions import (
    COLUMN_SUBJECTS,
    DAY,
    N_LARGEST,
    RECENT_DAYS,
    UNUSUAL_FACTOR,
    translate,
)
from txnsieve.operators.skew import join_group_summary, join_lookup
from txnsieve.schemas import TEXT_FIELDS, TRANSACTION_FIELDS
from txnsieve.scratch import checkpoint_dataframe, materialize_to_parquet
from txnsieve.session import run_concurrently

RESULT_TABLE = "stored_txns"
SUBJECT_COLUMNS = ("subject", "wanted_type", "counted_column")
REQUEST_KEYS = ("intent", "subject", "target")
RANKING_INTENTS = ("largest", "unusual")


def result_rows(questions_df: DataFrame, txns_df: DataFrame) -> DataFrame:
    """Return the matching rows, with ``question_id`` and ``sql_text``, for each question that selects transactions."""
    parsed_df = materialize_to_parquet(
        translate(questions_df).filter(
            F.col("intent").isNotNull() & F.col("counted_column").isNull()
        )
    )
    ranked_df = _ranked_rows(
        _ranking_candidates(_distinct_requests(parsed_df, *RANKING_INTENTS), txns_df)
    )
    overviews_df = parsed_df.filter(F.col("intent") == "overview").select(
        "question_id", "sql_text", *SUBJECT_COLUMNS
    )
    result_dfs = (
        _lookup_transactions(parsed_df, txns_df),
        join_lookup(
            parsed_df,
            checkpoint_dataframe(ranked_df.select(*REQUEST_KEYS, *TRANSACTION_FIELDS)),
            REQUEST_KEYS,
        ),
        join_lookup(
            _join_on_subject(overviews_df, txns_df),
            checkpoint_dataframe(overviews_df.drop(*SUBJECT_COLUMNS[1:])),
            ["subject"],
        ),
    )
    return reduce(
        DataFrame.union,
        (
            df.select("question_id", "sql_text", *TRANSACTION_FIELDS)
            for df in result_dfs
        ),
    )


def answer_questions(
    questions_df: DataFrame, index_df: DataFrame, txns_df: DataFrame
) -> DataFrame:
    """Return one row per question with its three ``nearest_tables``, ``intent``, ``sql_text`` and text ``answer``.

    ``sql_text`` queries only ``stored_txns``. Questions with no recognised intent get a fallback answer that
    suggests their nearest tables in the index.
    """
    parsed_df = materialize_to_parquet(translate(questions_df))
    intents = {row.intent for row in parsed_df.select("intent").distinct().collect()}

    def build_answers(intent_group: tuple[str, ...]) -> DataFrame:
        answers_df = checkpoint_dataframe(
            ANSWER_BUILDERS[intent_group](
                _distinct_requests(parsed_df, *intent_group), txns_df
            ).select(*REQUEST_KEYS, "answer")
        )
        return join_lookup(parsed_df, answers_df, REQUEST_KEYS).select(
            "question_id", "answer"
        )

    requested_groups = [
        intent_group for intent_group in ANSWER_BUILDERS if intents & set(intent_group)
    ]
    answer_dfs = [
        _answer_lookups(parsed_df, txns_df),
        *run_concurrently(txns_df.sparkSession, build_answers, requested_groups),
    ]
    suggestion = F.concat(
        F.lit("Try "),
        F.nullif(F.array_join(F.array_remove("tables", RESULT_TABLE), ", "), F.lit("")),
    )
    fallback = F.when(
        F.col("intent").isNotNull(), "Nothing like that is stored."
    ).otherwise(
        F.concat_ws(
            " ",
            F.lit("This is not a question that I can answer."),
            F.concat(suggestion, F.lit(".")),
        )
    )
    return (
        parsed_df.join(reduce(DataFrame.union, answer_dfs), "question_id", "left")
        .join(find_tables(questions_df, index_df), "question_id", "left")
        .select(
            "question_id",
            F.array_join("tables", ", ").alias("nearest_tables"),
            "intent",
            "sql_text",
            F.coalesce("answer", fallback).alias("answer"),
        )
    )


def _distinct_requests(parsed_df: DataFrame, *intents: str) -> DataFrame:
    return checkpoint_dataframe(
        parsed_df.filter(F.col("intent").isin(*intents))
        .select("intent", "target", *SUBJECT_COLUMNS)
        .distinct()
    )


def _matches_subject() -> Column:
    return F.col("wanted_type").isNull() | (F.col("txn_type") == F.col("wanted_type"))


def _subject_value() -> Column:
    """Return the row's account, merchant or location if that is the request's subject, otherwise null."""
    return F.coalesce(
        *(
            F.when(F.col("counted_column") == name, F.col(name))
            for name in COLUMN_SUBJECTS.values()
        )
    )


def _join_on_target(
    column: str, requests_df: DataFrame, txns_df: DataFrame
) -> DataFrame:
    """Join each request to the transactions that match its subject and whose ``column`` equals its target."""
    joined_df = join_lookup(
        txns_df.withColumn("target", F.col(column)), requests_df, ["target"]
    )
    return joined_df.filter(_matches_subject()).withColumn("item", _subject_value())


def _join_on_subject(requests_df: DataFrame, txns_df: DataFrame) -> DataFrame:
    """Emit each row once per requested subject it matches. There are only a dozen subjects, so fan-out is small."""
    subjects = [
        list(row) for row in requests_df.select(*SUBJECT_COLUMNS).distinct().collect()
    ]
    if not subjects:
        subjects, txns_df = [[None] * len(SUBJECT_COLUMNS)], txns_df.limit(0)
    literals = (
        F.lit(value).cast("string") for subject in subjects for value in subject
    )
    expanded_df = txns_df.select(
        "*", F.stack(F.lit(len(subjects)), *literals).alias(*SUBJECT_COLUMNS)
    )
    return expanded_df.filter(_matches_subject()).withColumn("item", _subject_value())


def _lookup_transactions(parsed_df: DataFrame, txns_df: DataFrame) -> DataFrame:
    requested_ids_df = checkpoint_dataframe(
        parsed_df.select("question_id", "sql_text", F.explode("ids").alias("txn_id"))
    )
    return join_lookup(txns_df, requested_ids_df, ["txn_id"])


def _ranking_candidates(requests_df: DataFrame, txns_df: DataFrame) -> DataFrame:
    """Return the candidate rows to rank for ``largest`` and ``unusual`` requests."""
    non_null_df = txns_df.filter(F.col("amount").isNotNull())
    abs_amount = F.abs("amount")
    merchant_stats_df = non_null_df.groupBy(F.col("merchant").alias("target")).agg(
        F.count("*").alias("n_usual"), F.sum(abs_amount).alias("usual_total")
    )
    is_unusual = abs_amount * F.col("n_usual") > UNUSUAL_FACTOR * F.col("usual_total")
    joined_df = _join_on_target(
        "merchant",
        checkpoint_dataframe(requests_df.join(merchant_stats_df, "target")),
        non_null_df,
    )
    return joined_df.filter((F.col("intent") == "largest") | is_unusual)


def _top_n_rows(df: DataFrame, *sort_keys: Column | str) -> DataFrame:
    ranked_df = df.withColumn(
        "rank_no",
        F.row_number().over(Window.partitionBy(*REQUEST_KEYS).orderBy(*sort_keys)),
    )
    return ranked_df.filter(F.col("rank_no") <= N_LARGEST)


def _ranked_rows(candidates_df: DataFrame) -> DataFrame:
    txns_df = candidates_df.filter(F.col("counted_column").isNull())
    return _top_n_rows(
        txns_df, F.abs("amount").desc(), "amount", *map(F.asc_nulls_last, TEXT_FIELDS)
    )


def _ordered_string_agg(sort_key: Column | str, entry: Column) -> Column:
    """Aggregate the entries into a comma-separated string, ordered by ``sort_key``."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(sort_key, entry.alias("entry"))))["entry"],
        ", ",
    )


def _totals() -> list[Column]:
    """Return count and sum aggregates, counting distinct accounts, merchants or locations, or all transaction rows."""
    subject_count = F.count_distinct("item") + F.count_if(
        F.col("counted_column").isNull()
    )
    return [
        subject_count.alias("tally"),
        F.coalesce(F.sum("amount"), F.lit(0)).alias("total"),
    ]


def _answer_lookups(parsed_df: DataFrame, txns_df: DataFrame) -> DataFrame:
    min_record = F.min(F.struct(*TRANSACTION_FIELDS))
    by_id_df = (
        _lookup_transactions(parsed_df, txns_df)
        .groupBy("question_id", "txn_id")
        .agg(F.count("*").alias("n"), min_record.alias("row"))
    )
    display_columns = (
        F.col("row")[field].cast("string")
        for field in ("txn_type", "amount", "merchant", "txn_time")
    )
    entry = F.format_string(
        "%s (%s of %s at %s on %s; %d stored)", "txn_id", *display_columns, "n"
    )
    return by_id_df.groupBy("question_id").agg(
        _ordered_string_agg("txn_id", entry).alias("answer")
    )


def _answer_rankings(requests_df: DataFrame, txns_df: DataFrame) -> DataFrame:
    candidates_df = _ranking_candidates(requests_df, txns_df)
    item_totals_df = (
        candidates_df.dropna(subset="item")
        .groupBy(*REQUEST_KEYS, "item")
        .agg(F.sum(F.abs("amount")).alias("worth"))
    )
    top_txns_df = _ranked_rows(candidates_df).select(
        *REQUEST_KEYS, F.coalesce("txn_id", F.lit("no id")), "amount", "rank_no"
    )
    entry = F.format_string("%d. %s (%s)", "rank_no", "item", "worth")
    ranked_df = _top_n_rows(item_totals_df, F.desc("worth"), "item").union(top_txns_df)
    return ranked_df.groupBy(*REQUEST_KEYS).agg(
        _ordered_string_agg("rank_no", entry).alias("answer")
    )


def _answer_recent_counts(requests_df: DataFrame, txns_df: DataFrame) -> DataFrame:
    start_date = txns_df.selectExpr(f"max({DAY}) - {RECENT_DAYS - 1}").first()[0]
    recent_df = _join_on_target("txn_location", requests_df, txns_df).filter(
        F.expr(DAY) >= F.lit(start_date)
    )
    answer = F.format_string(
        f"%d %s in the last {RECENT_DAYS} stored days, worth %s.",
        "tally",
        "subject",
        "total",
    )
    return recent_df.groupBy(*REQUEST_KEYS).agg(*_totals()).withColumn("answer", answer)


def _answer_daily_counts(requests_df: DataFrame, txns_df: DataFrame) -> DataFrame:
    daily_df = (
        _join_on_target("txn_location", requests_df, txns_df)
        .groupBy(*REQUEST_KEYS, F.expr(DAY).alias("day"))
        .agg(*_totals())
    )
    entry = F.concat_ws(": ", "day", "tally")
    return (
        daily_df.dropna(subset="day")
        .groupBy(*REQUEST_KEYS)
        .agg(_ordered_string_agg("day", entry).alias("answer"))
    )


def _answer_overviews(requests_df: DataFrame, txns_df: DataFrame) -> DataFrame:
    totals_df = (
        _join_on_subject(requests_df, txns_df).groupBy("subject").agg(*_totals())
    )
    answer = F.format_string("%d %s are stored, worth %s.", "tally", "subject", "total")
    return requests_df.join(totals_df, "subject").withColumn("answer", answer)


def _answer_comparisons(requests_df: DataFrame, txns_df: DataFrame) -> DataFrame:
    """Compare the target location with all others, whose count is the overall count minus target-only items."""
    subject_df = _join_on_subject(requests_df, txns_df).withColumn(
        "target", F.col("txn_location")
    )
    is_txn_subject = F.col("counted_column").isNull()
    is_single_location = (F.min("target") == F.max("target")) & (
        F.count("target") == F.count("*")
    )
    item_totals_df = subject_df.groupBy(
        "subject", "item", F.when(is_txn_subject, F.col("target")).alias("place")
    ).agg(
        F.when(is_single_location, F.min("target")).alias("target"),
        (F.count_if(is_txn_subject) + F.col("item").isNotNull().cast("int")).alias("n"),
        F.sum("amount").alias("amount"),
    )
    target_only_df = checkpoint_dataframe(
        item_totals_df.groupBy("subject", "target").agg(
            F.sum("n").alias("n"), F.sum("amount").alias("sum")
        )
    )
    overall_df = target_only_df.groupBy("subject").agg(
        F.sum("n").alias("n_all"), F.sum("sum").alias("total_all")
    )
    target_totals_df = (
        _join_on_target("txn_location", requests_df, txns_df)
        .groupBy(*REQUEST_KEYS)
        .agg(*_totals())
    )
    comparison_df = requests_df.join(target_totals_df, list(REQUEST_KEYS), "left").join(
        target_only_df, ["subject", "target"], "left"
    )
    target_count, target_total, target_only_count = (
        F.coalesce(name, F.lit(0)) for name in ("tally", "total", "n")
    )
    other_totals = (
        F.col("n_all") - target_only_count,
        F.coalesce("total_all", F.lit(0)) - target_total,
    )
    answer = F.format_string(
        "%d %s there, worth %s; %d elsewhere, worth %s.",
        target_count,
        "subject",
        target_total,
        *other_totals,
    )
    return join_group_summary(
        comparison_df, overall_df, ["subject"], "n_all"
    ).withColumn("answer", answer)


ANSWER_BUILDERS = {
    RANKING_INTENTS: _answer_rankings,
    ("recent_count",): _answer_recent_counts,
    ("daily_counts",): _answer_daily_counts,
    ("overview",): _answer_overviews,
    ("comparison",): _answer_comparisons,
}
