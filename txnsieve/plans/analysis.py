"""Analyst queries over the result table and the table catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsieve.functions.expressions import array_literal
from txnsieve.jobs.answers import answer_questions
from txnsieve.jobs.provisioning import discover_columns, provision_database
from txnsieve.jobs.table_index import INDEX_SCHEMA, build_table_index
from txnsieve.operators import reports
from txnsieve.operators.neighbours import find_similar_questions
from txnsieve.operators.outliers import find_amount_extremes
from txnsieve.operators.similarity import nearest_tables
from txnsieve.plans.inputs import Workspace, read_stored_txns
from txnsieve.sinks.catalog import read_catalog_database
from txnsieve.sinks.jdbc import JdbcDatabase
from txnsieve.sources.tables import read_table, get_messages_topic, get_table_path

ALL_FRAUDS = "SELECT * FROM flagged_txns"


def sql_all_frauds(
    spark: SparkSession,
    sf_dir: str,
    statement: str = ALL_FRAUDS,
    database: JdbcDatabase | None = None,
) -> DataFrame:
    """Load the stored transactions into a new ``flagged_txns`` database table and query it with Spark SQL.

    Defaults to an embedded Derby database, which remote executors cannot access. On a cluster, pass a
    server-hosted database.
    """
    database = database or Workspace(spark).embedded_database()
    database.create(spark)
    table = database.table("flagged_txns")
    table.append(read_stored_txns(spark, sf_dir), batch="stored_txns")
    return reports.run_sql(spark, statement, {"flagged_txns": table.read(spark)})


def job_provision_database(
    spark: SparkSession, sf_dir: str, database: JdbcDatabase | None = None
) -> DataFrame:
    """Load the topic into a new database and describe the resulting tables and columns.

    As in :func:`sql_all_frauds`, the default database is only accessible from this process.
    """
    workspace = Workspace(spark)
    database = database or workspace.embedded_database()
    provision_database(
        spark,
        get_messages_topic(sf_dir),
        database,
        workspace.catalog_table("staged"),
        workspace.checkpoint,
    )
    return discover_columns(spark, database)


def sql_activity_over_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hourly counts and totals of stored transactions."""
    return reports.hourly_activity(read_stored_txns(spark, sf_dir))


def sql_transaction_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up the stored rows for each transaction id mentioned in a question."""
    return reports.look_up_transactions(
        read_table(spark, sf_dir, "analyst_questions"), read_stored_txns(spark, sf_dir)
    )


def sql_account_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise stored transactions by account."""
    return reports.account_profiles(read_stored_txns(spark, sf_dir))


def sql_amount_extremes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return stored transactions with amounts below the 1st or above the 99th percentile."""
    return find_amount_extremes(read_stored_txns(spark, sf_dir))


def sql_merchant_type_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distribution of transaction types for each merchant."""
    return reports.merchant_type_mix(read_stored_txns(spark, sf_dir))


def sql_unusual_locations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each account's rarely used locations."""
    return reports.unusual_locations(read_stored_txns(spark, sf_dir))


def sql_location_spending(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate spending by location, ignoring case and trailing spaces."""
    return reports.location_spending(read_stored_txns(spark, sf_dir))


def preview_largest_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 25 stored transactions by amount."""
    return reports.largest_rows(read_stored_txns(spark, sf_dir))


def describe_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register the transaction tables and describe their columns as context for writing SQL."""
    table_names = ("txn_history", "topic_messages", "stored_txns")
    reports.register_tables(
        {name: spark.read.parquet(get_table_path(sf_dir, name)) for name in table_names}
    )
    return reports.describe_columns(spark, table_names)


def job_reset_result_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load, reset and reload a result table, then describe its columns."""
    table = Workspace(spark).catalog_table("flagged_txns")
    table.reset(spark)
    table.append(read_stored_txns(spark, sf_dir))
    table.reset(spark)
    rows_after_reset = table.read(spark).count()
    table.append(read_stored_txns(spark, sf_dir))
    declared_types = array_literal(table.column_types(spark).values(), "string")
    return reports.describe_columns(spark, [table.name]).select(
        "position_no",
        "column_name",
        F.element_at(declared_types, F.col("position_no")).alias("data_type"),
        F.lit(rows_after_reset).cast("bigint").alias("rows_after_reset"),
        "n_rows",
        (F.col("n_rows") - F.col("n_nulls")).alias("n_filled"),
    )


def retrieve_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three catalogue tables most similar to each question."""
    return nearest_tables(
        read_table(spark, sf_dir, "analyst_questions"),
        read_table(spark, sf_dir, "table_cards"),
    )


def approx_similar_questions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find three approximate nearest neighbours per question, avoiding an all-pairs comparison."""
    return find_similar_questions(read_table(spark, sf_dir, "analyst_questions"))


def job_build_table_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build an index of table descriptions and embeddings for the result database and the full catalogue."""
    workspace = Workspace(spark)
    result_table = workspace.catalog_table("stored_txns")
    index_table = workspace.table("index", INDEX_SCHEMA)
    result_table.create_database(spark)
    spark.catalog.createTable(
        result_table.name,
        get_table_path(sf_dir, "stored_txns"),
        "parquet",
        read_stored_txns(spark, sf_dir).schema,
    )
    build_table_index(
        read_catalog_database(spark, result_table.database),
        read_table(spark, sf_dir, "table_cards"),
        index_table,
    )
    return index_table.read(spark)


def job_answer_questions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a table index and return each question's nearest tables, SQL and natural-language answer."""
    questions_df = read_table(spark, sf_dir, "analyst_questions")
    return answer_questions(
        questions_df,
        job_build_table_index(spark, sf_dir),
        read_stored_txns(spark, sf_dir),
    )
