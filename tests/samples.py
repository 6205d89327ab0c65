"""Small test datasets. All accounts, merchants, messages and malformed lines are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from txnsieve.schemas import MEMBER_NAMES, MESSAGE_SCHEMA, TRANSACTION_FIELDS
from txnsieve.sources.literal import create_dataframe
from txnsieve.sources.tables import TABLE_SCHEMAS

SENT_AT = datetime(2024, 4, 1, 12, 0, tzinfo=timezone.utc)
DEFAULT_TRANSACTION = {
    "txn_time": "01-04-2024 12:00",
    "txn_id": "TXN1",
    "account_id": "ACC1",
    "amount": 10.0,
    "merchant": "Bakery",
    "txn_type": "Purchase",
    "txn_location": "Harbour",
}


def make_payload(**overrides) -> str:
    """Return the default transaction as a JSON payload, with the given fields overridden."""
    return json.dumps(
        {
            MEMBER_NAMES[field]: value
            for field, value in {**DEFAULT_TRANSACTION, **overrides}.items()
        }
    )


def make_messages_df(
    spark: SparkSession, values, first_offset: int = 0, partition: int = 0, sent=SENT_AT
) -> DataFrame:
    """Build a DataFrame of messages with the given values at consecutive offsets."""
    rows = [
        (
            partition,
            offset,
            "feed",
            None,
            value.encode() if isinstance(value, str) else value,
            sent,
            0,
        )
        for offset, value in enumerate(values, start=first_offset)
    ]
    return create_dataframe(spark, rows, MESSAGE_SCHEMA).coalesce(1)


def make_history_df(spark: SparkSession, overrides: list[dict]) -> DataFrame:
    """Build history rows, numbered from 1, by applying each dict of overrides to the default transaction."""
    rows = [
        (row_no, *{**DEFAULT_TRANSACTION, **fields}.values())
        for row_no, fields in enumerate(overrides, start=1)
    ]
    return create_dataframe(spark, rows, TABLE_SCHEMAS["txn_history"])


MERCHANTS = [
    "Bakery",
    "bakery",
    "Bakery ",
    "",
    " ",
    'O\'Neil "Deli"',
    "a\\b",
    "Café",
    "Café",
    "～",
    "😀",
    None,
]
TYPES = ["Purchase", "Purchase", "Refund", "purchase", "", None]
LOCATIONS = [
    "Harbour",
    "Harbour",
    "HARBOUR  ",
    " Harbour",
    "Ünter, Hill",
    "ünter, hill",
    "",
    "null",
    None,
]
BAD_TIMES = [
    None,
    "",
    "31-02-2024 10:00",
    "1-4-2024 9:30",
    "01-04-2024 12:00:01",
    " 01-04-2024 12:00",
    "01-04-2024 24:00",
]
BAD_MESSAGES = [
    None,
    b"",
    b" \t\n",
    b"plain text",
    b"17",
    b"null",
    b"{}",
    b'[{"Amount": 5}]',
    b'{"TransactionID": "TXN3", "Amou',
    b'{"amount": 5, "accountid": "ACC1"}',
    b'{"transaction": ""}',
    b'{"transaction": null}',
    b'{"transaction": 41}',
    b'{"transaction": "line\\nbreak \\"quoted\\" \\u00e9"}',
    b'{"transaction": "both", "TransactionID": 12}',
    b'{"Merchant": "bad \xff byte", "Amount": 3}',
    b'{"Amount": "n/a"}',
    b'{"Amount": true, "Location": false}',
]


def _random_transaction(rng: random.Random) -> dict:
    """Sample a skewed transaction: a third go to one account, and times cluster around midnight on a few scattered days."""
    event_time = datetime(2024, 1, 30) + timedelta(
        days=rng.choice([0, 1, 2, 10, 11, 40]), minutes=rng.randint(-70, 70)
    )
    amount = rng.choice(
        [
            50.0,
            50.0,
            0.0,
            -0.0,
            1.005,
            round(rng.lognormvariate(4, 2), 2),
            rng.uniform(-90, 900),
        ]
    )
    return {
        "txn_time": (
            rng.choice(BAD_TIMES)
            if rng.random() < 0.06
            else event_time.strftime("%d-%m-%Y %H:%M")
        ),
        "txn_id": rng.choice(
            [None, "TXN7", *(f"TXN{rng.randrange(300)}" for _ in range(8))]
        ),
        "account_id": rng.choice(
            ["ACC0"] * 4
            + [None, "", "acc0", *(f"ACC{rng.randrange(9)}" for _ in range(5))]
        ),
        "amount": (
            rng.choice([None, math.nan, math.inf, -math.inf])
            if rng.random() < 0.06
            else amount
        ),
        "merchant": (
            "x" * rng.choice([100, 101])
            if rng.random() < 0.04
            else rng.choice(MERCHANTS)
        ),
        "txn_type": rng.choice(TYPES),
        "txn_location": rng.choice(LOCATIONS),
    }


def _random_transactions(rng: random.Random, count: int) -> list[dict]:
    rows = [_random_transaction(rng) for _ in range(count)]
    rows += rng.sample(rows, count // 10) + [
        {**DEFAULT_TRANSACTION, "txn_time": "31-01-2024 23:59"}
    ] * (count // 4)
    rows += [dict.fromkeys(TRANSACTION_FIELDS)] * 2
    rng.shuffle(rows)
    return rows


def _random_messages(rng: random.Random, sent: list[dict]) -> list[dict]:
    amounts = ["1,234.565", "-0.005", "1e2", "", 1e20, 51, -50]
    values = [
        make_payload(**row).encode()
        for row in [*sent, *({"amount": amount} for amount in amounts)]
    ]
    values += BAD_MESSAGES * 2
    rng.shuffle(values)
    return [
        {
            "msg_partition": rng.choice([0, 0, 1, 5]),
            "msg_offset": 997 * index,
            "topic": "feed",
            "msg_key": rng.choice([None, b"", b"k\xc3"]),
            "msg_value": value,
            "msg_time": SENT_AT
            + timedelta(hours=index // 2 + rng.choice([0, 0, 0, -30, -1500])),
            "msg_time_type": pa.scalar(0, pa.int32()),
        }
        for index, value in enumerate(values)
    ]


def _make_stored_table(rows: list[dict]) -> pa.Table:
    valid_rows = [row for row in rows if len(row["merchant"] or "") <= 100]
    amounts = [row["amount"] for row in valid_rows]
    decimals = [
        (
            Decimal(f"{amount:.2f}")
            if amount is not None and math.isfinite(amount)
            else None
        )
        for amount in amounts
    ]
    return pa.Table.from_pylist(valid_rows).set_column(
        3, "amount", pa.array(decimals, pa.decimal128(18, 2))
    )


def _random_embeddings(rng: random.Random, count: int) -> pa.Array:
    vectors = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(count - 9)]
    collinear_vectors = [
        vectors[0],
        vectors[0],
        [4 * component for component in vectors[0]],
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 64,
        [1.0] * 63,
        [math.nan] + [1.0] * 63,
        [None] + [1.0] * 63,
    ]
    return pa.array(
        vectors + collinear_vectors + invalid_vectors, pa.list_(pa.float32())
    )


def _random_kmeans_model(
    rng: random.Random, model_id: int, centre_amounts: list[float]
) -> dict:
    labels = {
        "merchants": MERCHANTS[model_id:-1],
        "txn_types": ["Refund", ""],
        "txn_locations": ["Harbour"][: model_id % 2],
    }
    n_one_hot_features = sum(map(len, labels.values()))
    centres = [
        [amount, *(rng.random() for _ in range(n_one_hot_features))]
        for amount in centre_amounts
    ]
    return {"model_id": model_id, **labels, "centres": centres}


def _random_autoencoder(rng: random.Random, model_id: int) -> dict:
    weights = {
        name: [rng.gauss(0.1, 0.4) for _ in range(32)]
        for name in ("in_weights", "in_biases", "out_weights")
    }
    return {
        "model_id": model_id,
        "amount_mean": 120.0,
        "amount_deviation": 300.0,
        **weights,
        "out_bias": -0.4,
    }


def _random_outcome(rng: random.Random, outcome_id: int) -> dict:
    return {
        "outcome_id": outcome_id,
        "row_no": 3001 * rng.randrange(1000) - 9000 if outcome_id % 50 else None,
        "is_fraud": rng.choice([True, False, False, False, None]),
        "decided_at": SENT_AT + timedelta(days=rng.randrange(2)),
    }


def _make_line_rows(files: dict[str, list[str]]) -> list[dict]:
    return [
        {"file_name": name, "line_no": 3 * index - 5, "line_text": text}
        for name, lines in files.items()
        for index, text in reversed(list(enumerate(lines)))
    ]


HEADER = ",".join(MEMBER_NAMES.values())
CSV_FILES = {
    "plain.csv": [
        HEADER,
        *(
            f"01-02-2024 10:00,T{n},A{n % 3},{n * n / 4},M{n % 5},Purchase,L{n % 2}"
            for n in range(60)
        ),
    ],
    "odd name+%41:é.csv": [
        "",
        "   ",
        'When,"Ref, ""new""",,Value,Payee,Kind,City,Extra',
        '31-02-2024 10:00,1,+7,"1,200.00","Deli, ""Best""",a\\, ,9',
        "01-02-2024 10:00,2,-8,1e3,#,,,NaN,ignored",
        "x,1234567890123456789,9,.5",
        "  ",
        ",,,,,,",
        ",,,,,",
        'x,3,,1e999,"",,"a,b"',
        "x,4,, 5,m,t,l",
        "x,5,,5d,m,t,l",
        "\t",
    ],
    "_repeats.gz": [HEADER, HEADER, "t,i,a,-2.50,m,y,l", "t,i,a,-2.50,m,y,l"],
    "headless.csv": ["t,i,a,7,m,y,l"] * 3,
    "narrow.csv": ['a,b,"c,d,e,f,g"', "1,2.5,x,4,5,6,7"],
    "header only.csv": [HEADER],
    "blank.csv": ["", " "],
}
ARCHIVE_FILES = {
    "b 1+%.json": [
        '{"transaction":"7"}',
        "{}",
        "",
        '{"transaction":""}',
        '{"transaction":7}',
        '{"transaction":"cut',
    ],
    "a:0.json": [
        '{"transaction":"7"}',
        "  ",
        "\t",
        "[1]",
        "null",
        '{"other":1}',
        '{"transaction":"é\\n\\"x\\""}',
    ],
    "blank.json": [""],
    ".hidden.json": ['{"transaction":"hidden"}'],
    "_part=1.json": ['{"transaction":"hidden"}'],
}
QUESTIONS = [
    None,
    "",
    "txn7, TXN7 and tXn07?",
    "Are TXN12 and xTXN99999x related?",
    "TXN",
    "show all frauds",
]


def write_edge_case_tables(output_dir: Path) -> None:
    """Write each standard table as three Parquet part files, covering nulls, ties, duplicates and hot keys."""
    rng = random.Random(5)
    sent_txns = _random_transactions(rng, 300)
    tables = {
        "txn_history": [
            {"row_no": 3001 * index - 9000, **row}
            for index, row in enumerate(_random_transactions(rng, 700))
        ],
        "topic_messages": _random_messages(rng, sent_txns),
        "stored_txns": _make_stored_table(
            sent_txns[:150] + sent_txns[:20] + _random_transactions(rng, 200)
        ),
        "csv_lines": _make_line_rows(CSV_FILES),
        "archive_lines": _make_line_rows(ARCHIVE_FILES),
        "analyst_questions": pa.table(
            {
                "question_id": range(24, 0, -1),
                "question": QUESTIONS * 4,
                "embedding": _random_embeddings(rng, 24),
            }
        ),
        "table_cards": pa.table(
            {
                "table_id": range(14, 0, -1),
                "card_name": [f"card_{index}" for index in range(14)],
                "card_text": [None, "daily rows"] * 7,
                "embedding": _random_embeddings(rng, 14),
            }
        ),
        "kmeans_models": [
            _random_kmeans_model(rng, 3, [700.0, 50.2, 49.8]),
            _random_kmeans_model(rng, 1, [20.0, 1e9, 400.0]),
            _random_kmeans_model(rng, 2, [1e9, 0.0, -1e9]),
        ],
        "autoencoder_models": [
            _random_autoencoder(rng, model_id) for model_id in (2, 9, 4)
        ],
        "txn_outcomes": [_random_outcome(rng, outcome_id) for outcome_id in range(600)],
    }
    for name, rows in tables.items():
        table = rows if isinstance(rows, pa.Table) else pa.Table.from_pylist(rows)
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                table[part::3], output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
