"""Tests for the sink tables that jobs write to."""

import uuid
from collections import Counter
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from txnsieve.plans import analysis
from txnsieve.schemas import RESULT_SCHEMA
from txnsieve.sinks import jdbc
from txnsieve.sinks.catalog import CatalogTable
from txnsieve.sinks.daily import DailyTable
from txnsieve.sinks.jdbc import JdbcTable, build_range_predicates
from txnsieve.sinks.keyed import KeyedTable
from txnsieve.sinks.tables import FolderTable
from txnsieve.sources.literal import create_dataframe

# The SQL injection string is synthetic test data.
ROWS = [
    ("t", "TXN1", "'); DROP TABLE flagged; --", Decimal("-0.01"), "Café ", "", None),
    ("t", "TXN2", "ACC2", Decimal("9999999999999999.99"), "x" * 100, "a\\b", " "),
    ("t", "TXN2", "ACC2", Decimal("5.00"), None, None, None),
    (None,) * 7,
    (None,) * 7,
]


def derby_table() -> JdbcTable:
    return JdbcTable(
        f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true", "flagged"
    )


@pytest.fixture(params=["folder", "catalog", "database"])
def table(request, spark, tmp_path):
    if request.param == "folder":
        return FolderTable(str(tmp_path / "a table"), RESULT_SCHEMA)
    catalog_table = CatalogTable(
        f"test_{uuid.uuid4().hex}", "flagged", str(tmp_path / "a database")
    )
    table = catalog_table if request.param == "catalog" else derby_table()
    table.reset(spark)
    return table


def collect_row_counts(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_append_is_idempotent_only_with_batch_id(spark, table):
    df = create_dataframe(spark, ROWS, RESULT_SCHEMA)
    assert table.read(spark).count() == 0
    for batch_id in ("first", "first", "second", None, None):
        table.append(df, batch_id)
    assert collect_row_counts(table.read(spark)) == Counter(ROWS * 4)


def test_failed_append_commits_no_rows_and_can_be_retried(spark, table):
    df = spark.createDataFrame(ROWS, RESULT_SCHEMA)
    failing_df = df.withColumn(
        "txn_time",
        F.when(F.col("amount") == 5, F.raise_error("disk full")).otherwise("t"),
    )
    with pytest.raises(Exception, match="disk full"):
        table.append(failing_df, "batch")
    assert table.read(spark).count() == 0
    table.append(df, "batch")
    assert collect_row_counts(table.read(spark)) == Counter(ROWS)


@pytest.mark.parametrize("table", ["catalog", "database"], indirect=True)
def test_oversized_strings_are_rejected_and_reset_clears_rows_and_batch_ids(
    spark, table
):
    df = create_dataframe(spark, ROWS, RESULT_SCHEMA)
    table.append(df, "batch")
    with pytest.raises(Exception, match="does not fit|truncation"):
        table.append(df.withColumn("merchant", F.concat("merchant", F.lit("x"))))
    assert table.read(spark).count() == len(ROWS)
    table.reset(spark)
    assert table.read(spark).count() == 0
    table.append(df, "batch")
    assert collect_row_counts(table.read(spark)) == Counter(ROWS)


@pytest.mark.parametrize("table", ["catalog"], indirect=True)
def test_reset_does_not_affect_other_tables(spark, table):
    spark.range(3).write.saveAsTable(f"{table.database}.other")
    table.reset(spark)
    assert spark.table(f"{table.database}.other").count() == 3


def test_partitioned_jdbc_read_returns_each_row_once(spark):
    table = derby_table()
    table.append(create_dataframe(spark, ROWS, RESULT_SCHEMA))
    df = table.read(
        spark, build_range_predicates(table.quoted(spark, "amount"), [5, 0, 5, 100])
    )
    assert df.rdd.getNumPartitions() == 5 and collect_row_counts(df) == Counter(ROWS)


@pytest.mark.parametrize(
    "column", ["cast(exp(id / 100) AS decimal(18,2))", "repeat('x', id)"]
)
def test_default_jdbc_read_has_balanced_partitions(spark, column):
    table = replace(derby_table(), options={"numPartitions": "6"})
    table.append(spark.range(1000).selectExpr(f"IF(id > 0, {column}, NULL) AS content"))
    partition_sizes = collect_row_counts(
        table.read(spark).select(F.spark_partition_id())
    )
    assert (
        partition_sizes.total() == 1000
        and len(partition_sizes) == 6
        and max(partition_sizes.values()) < 250
    )


def test_string_filters_on_jdbc_table_match_exactly(spark, awkward_tables):
    sql_template = "SELECT * FROM {} WHERE txn_type = 'Purchase' AND merchant IN ('Bakery', '') AND amount > 1"
    result_df = analysis.sql_all_frauds(
        spark, awkward_tables, sql_template.format("flagged_txns")
    )
    assert_matches_sql(result_df, sql_template.format("stored_txns"), awkward_tables)


def test_repeated_jdbc_task_commit_does_not_duplicate_rows(spark, monkeypatch):
    table = derby_table()
    original_write = JdbcTable._write
    calls = []

    def duplicate_first_write(self, df, name):
        for _ in range(1 if calls else 2):
            original_write(self, df, name)
        calls.append(name)

    table.reset(spark)
    monkeypatch.setattr(JdbcTable, "_write", duplicate_first_write)
    table.append(create_dataframe(spark, ROWS, RESULT_SCHEMA))
    assert len(calls) == 2 and collect_row_counts(table.read(spark)) == Counter(ROWS)


def test_replay_completes_partially_committed_batch(spark, monkeypatch):
    table = derby_table()
    df = spark.range(100).selectExpr("id % 40 AS n")
    transaction = jdbc._JdbcConnection.transaction
    monkeypatch.setattr(jdbc, "ROWS_PER_TRANSACTION", 20)
    allowed_transactions = [transaction, transaction]
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(
            jdbc._JdbcConnection,
            "transaction",
            lambda connection: allowed_transactions.pop()(connection),
        )
        table.append(df, "batch")
    assert 0 < table.read(spark).count() < 100
    for _ in range(2):
        table.append(df.repartition(3), "batch")
    assert collect_row_counts(table.read(spark)) == collect_row_counts(df)


def test_keyed_table_keeps_latest_rows_across_compactions_and_replays(spark, tmp_path):
    schema = "key string, n bigint"
    table = KeyedTable(str(tmp_path / "table"), schema, ["key"], fold_every=2)
    expected = {}
    assert table.read(spark).collect() == []
    for batch_no, keys in enumerate([["a", "b", None], ["a"], ["c", None], [], ["b"]]):
        table.upsert(
            create_dataframe(spark, [(key, batch_no) for key in keys], schema),
            f"job-{batch_no}",
        )
        table.upsert(create_dataframe(spark, [("a", -1)], schema), "job-0")
        expected |= dict.fromkeys(keys, batch_no)
        assert collect_row_counts(table.read(spark)) == Counter(expected.items())
    assert [folder.rpartition(".")[2] for folder in table.absorbed_folders(spark)] == [
        "job-0",
        "job-1",
        "job-2",
    ]


DAY_SCHEMA = "n bigint, event_day date"
FIRST = date(2024, 1, 9)
SECOND = date(2024, 1, 10)


def test_daily_partition_overwrite_is_atomic_and_preserves_other_partitions(
    spark, tmp_path
):
    table = DailyTable(str(tmp_path / "table"), DAY_SCHEMA)
    assert table.last_day(spark) is None
    table.replace_days(
        create_dataframe(
            spark, [(1, FIRST), (2, SECOND), (3, SECOND), (4, None)], DAY_SCHEMA
        )
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace_days(table.read(spark).withColumn("n", F.expr("10 DIV (n - 3)")))
    for _ in range(2):
        table.replace_days(create_dataframe(spark, [(5, SECOND)], DAY_SCHEMA))
    assert collect_row_counts(table.read(spark)) == Counter(
        [(1, FIRST), (5, SECOND), (4, None)]
    )
    assert table.last_day(spark) == SECOND
