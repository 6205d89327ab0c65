"""Tests for parsing and encoding messages. The malformed messages are synthetic."""

import json
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.samples import make_history_df, make_messages_df, make_payload
from txnsieve.operators import messages
from txnsieve.schemas import MEMBER_NAMES, TRANSACTION_FIELDS

AMOUNTS = {
    "12": "12.00",
    "12.345": "12.35",
    "-0.005": "-0.01",
    "1.00499999999999999999": "1.00",
    "1234567890123456.78": "1234567890123456.78",
    "9999999999999999.994": "9999999999999999.99",
    "9999999999999999.995": None,
    "1.5e3": "1500.00",
    "1e-99999999": "0.00",
    "1e99999999": None,
    '"1e-99999999"': "0.00",
    '"1e99999999"': None,
    '"1,234.505"': "1234.51",
    '"+.5"': "0.50",
    '" 5"': None,
    '"$5"': None,
    '""': None,
    "NaN": None,
    "true": None,
    "[5]": None,
}


def parse_messages(spark, values):
    return (
        messages.parse_records(make_messages_df(spark, values))
        .orderBy("msg_offset")
        .collect()
    )


def test_amounts_round_as_exact_decimals_and_invalid_amounts_preserve_other_fields(
    spark,
):
    rows = parse_messages(
        spark, [f'{{"Amount": {amount}, "Merchant": "kept"}}' for amount in AMOUNTS]
    )
    assert [row.amount for row in rows] == [
        expected and Decimal(expected) for expected in AMOUNTS.values()
    ]
    assert [row.status for row in rows] == [
        "ok" if expected else "bad_amount" for expected in AMOUNTS.values()
    ]
    assert {row.merchant for row in rows} == {"kept"}


@pytest.mark.parametrize(
    ("status", "values"),
    [
        ("empty", [None, "", " \t\r\n"]),
        (
            "malformed",
            [
                "text",
                "5",
                "null",
                '"x"',
                "[]",
                f"[{make_payload()}]",
                '{"Merchant": "a", "Amount": tru}',
            ],
        ),
        (
            "malformed",
            [make_payload()[:length] for length in range(1, len(make_payload()))],
        ),
        (
            "no_fields",
            [
                "{}",
                '{"transaction": "5"}',
                '{"amount": 5}',
                '{"Amount": null}',
                '{"x": {"Amount": 5}}',
            ],
        ),
    ],
)
def test_messages_without_a_record_parse_to_all_null_fields(spark, status, values):
    rows = parse_messages(spark, values)
    assert {row.status for row in rows} == {status}
    assert {row[field] for row in rows for field in TRANSACTION_FIELDS} == {None}


def test_text_length_is_measured_in_code_points(spark):
    values = [
        make_payload(merchant="😀" * 100),
        make_payload(merchant="x" * 101),
        make_payload(amount=None),
        "{}",
    ]
    validated_df = messages.validate_messages(
        make_messages_df(spark, values), messages.scoring_rejection_reason()
    ).orderBy("msg_offset")
    assert [row.reason for row in validated_df.collect()] == [
        None,
        "text_too_long",
        "no_amount",
        "no_fields",
    ]


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    values = [b"a\xffb", b"\xed\xa0\x80", b"\xe2\x82", "é".encode()]
    decoded = (
        messages.decode_messages(make_messages_df(spark, values))
        .orderBy("msg_offset")
        .collect()
    )
    assert [row.value_str for row in decoded] == [
        value.decode(errors="replace") for value in values
    ]


def test_encoding_preserves_nulls_and_float_precision(spark):
    history_df = make_history_df(
        spark,
        [
            {"amount": 0.1 + 0.2, "merchant": 'a"\\\né'},
            {"amount": math.nan, "txn_id": None},
        ],
    )
    first, second = (
        json.loads(row.msg_value)
        for row in messages.encode_messages(history_df).collect()
    )
    assert list(first) == list(second) == list(MEMBER_NAMES.values())
    assert (first["Amount"], first["Merchant"]) == (0.1 + 0.2, 'a"\\\né')
    assert (second["Amount"], second["TransactionID"]) == (None, None)


def test_filters_do_not_reparse_json(spark, tmp_path):
    make_messages_df(spark, [make_payload()]).write.parquet(str(tmp_path / "topic"))
    records_df = messages.scorable_records(
        spark.read.parquet(str(tmp_path / "topic"))
    ).filter(F.col("merchant") != "")
    plan = records_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField(Timestamp") == 1
