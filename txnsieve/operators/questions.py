"""Translate routine analyst questions into SQL queries on ``stored_txns``.

Each question is matched against regex patterns to extract its intent, its subject (all transactions, one transaction
type, or accounts, merchants or locations) and its target, a location or merchant captured verbatim. The statement is
built from the intent's SQL template, in which the target only ever appears as a string literal.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnsieve.operators.reports import named_ids
from txnsieve.schemas import TEXT_FIELDS

# Capture group 1 is the subject and group 2 is the target.
PHRASINGS = {
    "recent_count": r"how many (\w+) (?:did we see |were there )?in (.*?) last week",
    "comparison": r"compare (\w+) between (.*?) and everywhere else",
    "daily_counts": r"(\w+) by day, (.*?) only\b",
    "largest": r"(?:list |show )?(?:the )?largest (\w+) (?:for|at) (.*)",
    "unusual": r"which (\w+) at (.*?) look unusual",
    "overview": r"(?:show|list) all (\w+)()[?.\s]*\z",
}
# Subjects that refer to all stored rows, to the rows of one ``txn_type``, and to the values of one column.
WHOLE_SUBJECTS = ("alerts", "frauds", "transactions")
TYPES = ("Purchase", "Payment", "Withdrawal", "Transfer", "Deposit", "Refund")
TYPE_SUBJECTS = {f"{name.lower()}s": name for name in TYPES}
COLUMN_SUBJECTS = {
    "accounts": "account_id",
    "merchants": "merchant",
    "locations": "txn_location",
}
SUBJECTS = (*WHOLE_SUBJECTS, *TYPE_SUBJECTS, *COLUMN_SUBJECTS)

N_LARGEST = 3
RECENT_DAYS = 7
# An amount is unusual if its absolute value exceeds this multiple of the merchant's mean absolute amount.
UNUSUAL_FACTOR = 5
DAY = "date(try_to_timestamp(txn_time, 'dd-MM-yyyy HH:mm'))"
LARGEST_FIRST_ORDER = ", ".join(
    ["abs(amount) DESC", "amount", *(f"{field} NULLS LAST" for field in TEXT_FIELDS)]
)


def translate(questions: DataFrame) -> DataFrame:
    """Return the ``intent``, ``subject``, ``target``, referenced ``ids`` and ``sql_text`` for each ``question_id``.

    ``wanted_type`` and ``counted_column`` hold the transaction type or column that the subject maps to. A question that
    mentions transaction IDs is a ``lookup``. If no pattern matches, the intent and the statement are null.
    """
    pattern_matches = []
    for intent, phrasing in PHRASINGS.items():
        pattern = rf"(?is)\A\s*{phrasing}"
        subject, target = (
            F.regexp_extract("question", pattern, group) for group in (1, 2)
        )
        parsed = F.struct(
            F.lit(intent).alias("intent"),
            F.lower(subject).alias("subject"),
            target.alias("target"),
        )
        pattern_matches.append(F.when(F.lower(subject).isin(*SUBJECTS), parsed))
    return (
        questions.withColumn("ids", named_ids(F.col("question")))
        .select(
            "question_id",
            "ids",
            F.inline_outer(
                F.array(F.when(F.size("ids") == 0, F.coalesce(*pattern_matches)))
            ),
        )
        .withColumns(
            {
                "intent": F.when(F.size("ids") > 0, "lookup").otherwise(
                    F.col("intent")
                ),
                "wanted_type": _map_subject(TYPE_SUBJECTS),
                "counted_column": _map_subject(COLUMN_SUBJECTS),
            }
        )
        .withColumn("sql_text", _build_sql_statement())
    )


def _map_subject(mapping: dict[str, str]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("subject") == subject, value)
            for subject, value in mapping.items()
        )
    )


def _sql_string_literal(text: Column) -> Column:
    """Quote text for SQL. Quotes, backslashes and dollar signs become ``chr()`` calls so no dialect interprets them."""
    for character in "'\\$":
        text = F.replace(
            text, F.lit(character), F.lit(f"' || chr({ord(character)}) || '")
        )
    return F.concat(F.lit("'"), text, F.lit("'"))


def _build_sql_statement() -> Column:
    """Build each question's SQL statement. In the templates, %1$s is the target, %2$s the transaction type filter,
    %3$s the subject's column and %4$s the argument to ``count``.
    """
    type_filter = F.coalesce(
        F.concat(F.lit(" AND txn_type = '"), "wanted_type", F.lit("'")), F.lit("")
    )
    totals_sql = "count(%4$s) AS tally, sum(amount) AS total FROM stored_txns"
    merchant_sql = "FROM stored_txns WHERE merchant = %1$s AND amount IS NOT NULL"
    sum_subquery, count_subquery = (
        f"(SELECT {agg} {merchant_sql})" for agg in ("sum(abs(amount))", "count(*)")
    )
    conditions = {
        "largest": "",
        "unusual": f" AND abs(amount) * {count_subquery} > {UNUSUAL_FACTOR} * {sum_subquery}",
    }
    row_templates = {
        "overview": "SELECT * FROM stored_txns WHERE true%2$s",
        **{
            intent: f"SELECT * {merchant_sql}%2$s{condition} ORDER BY {LARGEST_FIRST_ORDER} LIMIT {N_LARGEST}"
            for intent, condition in conditions.items()
        },
    }
    aggregate_templates = {
        "overview": f"SELECT {totals_sql}",
        "recent_count": (
            f"SELECT {totals_sql} WHERE txn_location = %1$s%2$s "
            f"AND {DAY} > (SELECT max({DAY}) - {RECENT_DAYS} FROM stored_txns)"
        ),
        "comparison": f"SELECT txn_location <=> %1$s AS is_there, {totals_sql} WHERE true%2$s GROUP BY is_there",
        "daily_counts": (
            f"SELECT {DAY} AS day, {totals_sql} WHERE txn_location = %1$s%2$s GROUP BY day HAVING day IS NOT NULL"
        ),
        **{
            intent: (
                f"SELECT %3$s AS item, sum(abs(amount)) AS worth {merchant_sql} AND %3$s IS NOT NULL{condition} "
                f"GROUP BY item ORDER BY worth DESC, item LIMIT {N_LARGEST}"
            )
            for intent, condition in conditions.items()
        },
    }
    count_arg = F.coalesce(F.concat(F.lit("DISTINCT "), "counted_column"), F.lit("*"))
    format_args = (
        _sql_string_literal(F.col("target")),
        type_filter,
        F.col("counted_column"),
        count_arg,
    )
    lookup_sql = F.format_string(
        "SELECT * FROM stored_txns WHERE txn_id IN ('%s')", F.array_join("ids", "', '")
    )
    statement = F.when(F.col("intent") == "lookup", lookup_sql)
    for predicate, templates in (
        (F.col("counted_column").isNull(), row_templates),
        (F.lit(True), aggregate_templates),
    ):
        for intent, template in templates.items():
            statement = statement.when(
                predicate & (F.col("intent") == intent),
                F.format_string(template, *format_args),
            )
    return statement
