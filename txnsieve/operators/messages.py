"""Decode, parse and encode topic messages. All functions support both batch and streaming DataFrames.

One topic carries two kinds of JSON object: transactions, whose keys are ``MEMBER_NAMES``, and envelopes,
whose only key is ``transaction``. Malformed messages never fail a job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnsieve.functions.amounts import is_finite, parse_number, to_cents
from txnsieve.functions.expressions import expand_struct_once, with_columns_once
from txnsieve.functions.text import (
    CORRUPT_RECORD_FIELD,
    parse_json_object,
    quote_json_numbers,
    string_schema,
    decode_utf8,
)
from txnsieve.schemas import (
    OFFSET_FIELDS,
    MAX_TEXT_LENGTH,
    MEMBER_NAMES,
    MONEY_TYPE,
    TEXT_FIELDS,
    TRANSACTION_FIELDS,
)


def value_text() -> Column:
    """Decode the full message value as a UTF-8 string."""
    return decode_utf8(F.col("msg_value"))


def value_json() -> Column:
    """Cast the message value to a string for the JSON parser, which replaces invalid bytes itself."""
    return F.col("msg_value").cast("string")


def envelope_value() -> Column:
    """Extract the ``transaction`` field as a string, or null if it is missing or the message is not a JSON object."""
    return F.from_json(value_json(), string_schema("transaction"))["transaction"].alias(
        "transaction"
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Replace the binary key and value with the string columns ``key_str`` and ``value_str``."""
    decoded_columns = {
        "key_str": decode_utf8(F.col("msg_key")),
        "value_str": value_text(),
    }
    return messages.withColumns(decoded_columns).drop("msg_key", "msg_value")


def parse_as_text(messages: DataFrame) -> DataFrame:
    """Add the seven fields as unvalidated strings, the envelope value ``transaction``, and ``is_malformed``."""
    payload = parse_json_object(
        value_json(), string_schema(*MEMBER_NAMES.values(), "transaction")
    )
    parsed_df = messages.select(
        "*",
        expand_struct_once(payload).alias(
            *MEMBER_NAMES, "transaction", CORRUPT_RECORD_FIELD
        ),
    )
    return parsed_df.withColumn(
        "is_malformed", F.col(CORRUPT_RECORD_FIELD).isNotNull()
    ).drop(CORRUPT_RECORD_FIELD)


def parse_as_exact_text(messages: DataFrame) -> DataFrame:
    """Parse messages like :func:`parse_as_text`, preserving the full precision of ``amount``.

    The parser converts fractional numbers through a double, which keeps 15 digits. The few messages with a longer
    number or a very large exponent are reparsed with their numbers quoted.
    """
    amount_key = MEMBER_NAMES["amount"]
    raw_amount = F.from_json(
        quote_json_numbers(value_text()), string_schema(amount_key)
    )[amount_key]
    may_be_lossy = F.col("amount").rlike(r'\A(?:-?\d|"?-?Inf)') & value_json().rlike(
        r"\d(?:[\d.]{15}|[eE][+-]?\d{3})"
    )
    return parse_as_text(messages).withColumn(
        "amount", F.coalesce(F.when(may_be_lossy, raw_amount), "amount")
    )


def _parse_exact_amount() -> Column:
    """Parse the ``amount`` string and round it to cents.

    JSON numbers are converted to strings through a double, which can lose digits that affect rounding.
    The few amounts that are not plain cent values are therefore reparsed as decimals. Values far out of range are
    handled first, because rescaling something like 1e-99999999 would stall the task.
    """
    amount_str = F.replace(F.col("amount"), F.lit(","))
    magnitude = F.abs(parse_number(amount_str))
    amount_key = MEMBER_NAMES["amount"]
    return (
        F.when(
            F.col("amount").rlike(r"\A-?\d{1,7}(?:\.\d\d?)?\z"),
            to_cents(F.col("amount")),
        )
        .when(magnitude < 0.001, to_cents(F.lit(0)))
        .when(
            magnitude <= 1e16,
            F.from_json(value_json(), f"{amount_key} {MONEY_TYPE}")[amount_key],
        )
    )


def parse_records(messages: DataFrame) -> DataFrame:
    """Add the seven typed fields, the envelope value ``transaction``, and ``status``.

    ``status`` is the first match among ``empty``, ``malformed`` (not a JSON object), ``bad_amount`` (the
    amount is non-numeric or too large; the other fields are kept), ``no_fields`` and ``ok``.
    """
    text_df = parse_as_text(messages).withColumn("amount_text", F.col("amount"))
    typed_df = with_columns_once(text_df, {"amount": _parse_exact_amount()})
    status = (
        F.when(
            F.col("amount_text").isNotNull() & F.col("amount").isNull(), "bad_amount"
        )
        .when(has_any_field(), "ok")
        .when(F.col("msg_value").isNull() | ~value_text().rlike(r"\S"), "empty")
        .when(F.col("is_malformed"), "malformed")
        .otherwise("no_fields")
    )
    return typed_df.select(
        *messages.columns, *TRANSACTION_FIELDS, "transaction", status.alias("status")
    )


def has_any_field() -> Column:
    """Check whether any of the seven transaction fields is non-null."""
    return F.expr(" OR ".join(f"{field} IS NOT NULL" for field in TRANSACTION_FIELDS))


def has_oversized_text() -> Column:
    """Check whether any text field exceeds the result table's length limit."""
    lengths = ", ".join(f"length({field})" for field in TEXT_FIELDS)
    return F.expr(f"greatest(0, {lengths}) > {MAX_TEXT_LENGTH}")


def storage_rejection_reason() -> Column:
    """Return the reason a :func:`parse_records` row cannot be written to the result table, or null if it can."""
    return F.when(~has_any_field(), F.col("status")).when(
        has_oversized_text(), "text_too_long"
    )


def scoring_rejection_reason() -> Column:
    """Return the reason a detector cannot both score and store a :func:`parse_records` row, or null if it can."""
    return storage_rejection_reason().when(F.col("amount").isNull(), "no_amount")


def validate_messages(
    messages: DataFrame, reason: Column, *extra_columns: str
) -> DataFrame:
    """Parse messages into partition and offset, the seven fields, any ``extra_columns``, and a rejection ``reason``.

    Only rejected messages keep their raw value, which makes the result cheap to cache.
    """
    validated_df = parse_records(messages).withColumn("reason", reason)
    raw_value = F.when(F.col("reason").isNotNull(), F.col("msg_value")).alias(
        "msg_value"
    )
    return validated_df.select(
        *OFFSET_FIELDS, *TRANSACTION_FIELDS, *extra_columns, raw_value, "reason"
    )


def to_quarantine_rows(validated_df: DataFrame) -> DataFrame:
    """Return the messages rejected by :func:`validate_messages` as quarantine rows."""
    return validated_df.filter(F.col("reason").isNotNull()).select(
        *OFFSET_FIELDS, "msg_value", "reason"
    )


def storable_records(messages: DataFrame) -> DataFrame:
    """Return the parsed messages that can be written to the result table."""
    return parse_records(messages).filter(has_any_field() & ~has_oversized_text())


def scorable_records(messages: DataFrame) -> DataFrame:
    """Return the parsed messages that can be written to the result table and have an amount."""
    return storable_records(messages).filter(F.col("amount").isNotNull())


def records_with_amount(messages: DataFrame) -> DataFrame:
    """Return the parsed messages that have an amount, regardless of their other fields."""
    return parse_records(messages).filter(F.col("amount").isNotNull())


def encode_messages(transactions: DataFrame) -> DataFrame:
    """Serialize each transaction to ``msg_value`` as a JSON object with all seven fields, including nulls.

    JSON has no NaN or infinity, so such amounts become null.
    """
    payload = F.struct(
        *(F.col(field).alias(json_key) for field, json_key in MEMBER_NAMES.items())
    )
    return transactions.withColumn(
        "amount", F.when(is_finite(F.col("amount")), F.col("amount"))
    ).select(
        F.to_json(payload, {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("msg_value")
    )
