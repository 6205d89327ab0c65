"""Relational database tables accessed over JDBC.

Spark's JDBC writer commits per task, so a lost executor or a replayed batch would write duplicates.
Instead, executors write to a staging table, and the database copies its rows to the target in one transaction that
also records the batch name in the commit log, ``<table>_batches``. Large named batches are committed in chunks of
bounded size. Rows are assigned to chunks by content hash, so a replay can skip chunks that are already committed.
"""

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from txnsieve.functions.expressions import identifier_sql
from txnsieve.schemas import RESULT_COLUMN_TYPES, RESULT_SCHEMA

STAGING_ATTEMPTS = 3
STAGING_COLUMNS = ("staged_task", "staged_row", "staged_draw")
RANDOM_KEY_RANGE = 2**30
ROWS_PER_TRANSACTION = 1_000_000
ROWS_PER_READ_TASK = 2_000_000
HISTOGRAM_BINS = 32
# Maps each JDBC subprotocol to the connection option that creates a missing database.
CREATE_DATABASE_OPTIONS = {
    "derby": "create",
    "mysql": "createDatabaseIfNotExist",
    "mariadb": "createDatabaseIfNotExist",
}


def build_range_predicates(column: str, boundaries: Sequence[float]) -> list[str]:
    """Build predicates that partition a read at ``boundaries``. Every value, including null, matches exactly one."""
    bounds = sorted(set(boundaries))
    if not bounds:
        return []
    inner_ranges = [
        f"{column} >= {low} AND {column} < {high}"
        for low, high in zip(bounds, bounds[1:])
    ]
    return [
        f"{column} IS NULL",
        f"{column} < {bounds[0]}",
        *inner_ranges,
        f"{column} >= {bounds[-1]}",
    ]


def _get_partition_column(schema: StructType) -> str | None:
    """Return the first numeric column, if any. It is used to partition reads and is therefore indexed."""
    return next(
        (column.name for column in schema if isinstance(column.dataType, NumericType)),
        None,
    )


def _get_dialect(spark: SparkSession, url: str):
    return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)


class _JdbcConnection:
    """A JDBC connection wrapper for statements that Spark's reader and writer cannot execute."""

    def __init__(self, connection):
        self._connection = connection

    def run(self, sql: str, *parameters: str) -> int | None:
        """Execute a statement. If it returns rows, return the first column of the first row as an integer."""
        with closing(self._connection.prepareStatement(sql)) as statement:
            for position, parameter in enumerate(parameters, start=1):
                statement.setString(position, parameter)
            if not statement.execute():
                return None
            result = statement.getResultSet()
            return result.getLong(1) if result.next() else None

    def numbers(self, sql: str) -> list[float]:
        """Return the first row of a query as floats, with nulls read as 0."""
        with closing(self._connection.createStatement()) as statement:
            result = statement.executeQuery(sql)
            result.next()
            return [
                result.getDouble(index + 1)
                for index in range(result.getMetaData().getColumnCount())
            ]

    def user_tables(self) -> list[list[str]]:
        """List non-system tables as ``[name]``, or ``[schema, name]`` for those outside the current schema."""
        columns = ("TABLE_TYPE", "TABLE_SCHEM", "TABLE_NAME")
        default_schemas = (None, self._connection.getSchema())
        with closing(
            self._connection.getMetaData().getTables(
                self._connection.getCatalog(), None, "%", None
            )
        ) as rows:
            tables = [
                list(map(rows.getString, columns)) for _ in iter(rows.next, False)
            ]
        return [
            [name] if schema in default_schemas else [schema, name]
            for kind, schema, name in tables
            if kind == "TABLE"
        ]

    def create_index(self, table: str, column: str) -> None:
        self.run(f"CREATE INDEX ranges_{uuid.uuid4().hex[:12]} ON {table} ({column})")

    def has_table(self, name: str) -> bool:
        try:
            self.run(f"SELECT 1 FROM {name} WHERE 1 = 0")
        except Py4JJavaError:
            return False
        return True

    @contextmanager
    def transaction(self) -> Iterator[None]:
        self._connection.setAutoCommit(False)
        try:
            yield
            self._connection.commit()
        except BaseException:
            self._connection.rollback()
            raise
        finally:
            self._connection.setAutoCommit(True)


@contextmanager
def _connect(
    spark: SparkSession, url: str, options: Mapping[str, str]
) -> Iterator[_JdbcConnection]:
    """Connect through Spark's connection factory, so that the same driver JARs and credentials apply."""
    scala_options = spark._jvm.PythonUtils.toScalaMap(
        {**options, "url": url, "dbtable": "unused"}
    )
    jdbc_options = (
        spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            scala_options
        )
    )
    with closing(
        _get_dialect(spark, url).createConnectionFactory(jdbc_options).apply(-1)
    ) as connection:
        yield _JdbcConnection(connection)


@dataclass(frozen=True)
class JdbcTable:
    """A database table.

    ``options`` are Spark's JDBC options, such as ``user``, ``password``, ``batchsize`` and ``numPartitions``.
    """

    url: str = field(repr=False)
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(
        self, spark: SparkSession, predicates: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the table with one partition per predicate, defaulting to ranges derived from the data.

        Numeric filters are pushed down. String filters are evaluated in Spark, since a database may use a looser
        collation or not support comparisons on long text types.
        """
        if predicates is None:
            predicates = self._ranges(spark)
        df = spark.read.jdbc(
            self.url,
            self.name,
            predicates=list(predicates) or None,
            properties=dict(self.options),
        )
        string_columns = [
            column.name
            for column in df.schema
            if isinstance(column.dataType, StringType)
        ]
        return df.withColumns(
            {
                name: F.concat(F.col(identifier_sql(name)), F.lit(""))
                for name in string_columns
            }
        )

    def quoted(self, spark: SparkSession, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        return _get_dialect(spark, self.url).quoteIdentifier(column)

    def reset(self, spark: SparkSession) -> None:
        """Recreate the table as an empty result table and drop its commit log."""
        with _connect(spark, self.url, self.options) as database:
            for name in (self.name, self._ledger):
                if database.has_table(name):
                    database.run(f"DROP TABLE {name}")
        self.create(spark)

    def create(self, spark: SparkSession, schema: StructType | None = None) -> None:
        """Create the table if it is missing, using ``schema`` with unbounded strings or else the result schema."""
        with _connect(spark, self.url, self.options) as database:
            if database.has_table(self.name):
                return
            if schema:
                self._write(spark.createDataFrame([], schema).limit(0), self.name)
            else:
                columns = ", ".join(
                    f"{self.quoted(spark, name)} {dtype}"
                    for name, dtype in RESULT_COLUMN_TYPES.items()
                )
                database.run(f"CREATE TABLE {self.name} ({columns})")
            if partition_column := _get_partition_column(
                schema or StructType.fromDDL(RESULT_SCHEMA)
            ):
                database.create_index(self.name, self.quoted(spark, partition_column))

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        """Append rows, creating the table if it does not exist. Batches that are already committed are skipped."""
        spark = df.sparkSession
        with _connect(spark, self.url, self.options) as database:
            if batch and self._has_seen(database, batch):
                return
            with self._staged(database, df) as staging:
                self.create(spark, df.schema)
                columns = ", ".join(self.quoted(spark, name) for name in df.columns)
                insert_sql = f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging}"
                if batch:
                    self._move_in_parts(
                        database,
                        insert_sql,
                        staging,
                        self.quoted(spark, STAGING_COLUMNS[-1]),
                        batch,
                    )
                else:
                    database.run(insert_sql)

    def _move_in_parts(
        self,
        database: _JdbcConnection,
        insert_sql: str,
        staging: str,
        draw: str,
        batch: str,
    ) -> None:
        """Commit staged rows in chunks, split on the hash column ``draw``.

        The last chunk is logged under the batch name itself, which marks the batch as complete.
        """
        n_chunks = max(
            math.ceil(
                database.run(f"SELECT COUNT(*) FROM {staging}") / ROWS_PER_TRANSACTION
            ),
            1,
        )
        if n_chunks > 1:
            database.create_index(staging, draw)
        for chunk in reversed(range(n_chunks)):
            chunk_name = f"{batch}/{chunk}" if chunk else batch
            low = RANDOM_KEY_RANGE * chunk // n_chunks
            high = RANDOM_KEY_RANGE * (chunk + 1) // n_chunks
            if not self._has_seen(database, chunk_name):
                with database.transaction():
                    database.run(f"INSERT INTO {self._ledger} VALUES (?)", chunk_name)
                    database.run(
                        f"{insert_sql} WHERE {draw} >= {low} AND {draw} < {high}"
                    )

    def _has_seen(self, database: _JdbcConnection, batch: str) -> bool:
        if not database.has_table(self._ledger):
            database.run(
                f"CREATE TABLE {self._ledger} (batch_name VARCHAR(128) NOT NULL PRIMARY KEY)"
            )
        return (
            database.run(
                f"SELECT COUNT(*) FROM {self._ledger} WHERE batch_name = ?", batch
            )
            > 0
        )

    @property
    def _ledger(self) -> str:
        return self._sibling("batches")

    def _sibling(self, suffix: str) -> str:
        """Return the table name with a suffix added, before the closing quote if there is one."""
        stem = self.name.rstrip('"`]')
        return f"{stem}_{suffix}{self.name[len(stem) :]}"

    @contextmanager
    def _staged(self, database: _JdbcConnection, df: DataFrame) -> Iterator[str]:
        """Yield the name of a new staging table that contains each row exactly once.

        A task that committed twice is detected by its row count exceeding its row ID range.
        """
        tags = (
            F.spark_partition_id(),
            F.monotonically_increasing_id(),
            F.pmod(F.xxhash64("*"), F.lit(RANDOM_KEY_RANGE)),
        )
        tagged_df = df.withColumns(dict(zip(STAGING_COLUMNS, tags)))
        task_column, row_id_column, _ = (
            self.quoted(df.sparkSession, name) for name in STAGING_COLUMNS
        )
        duplicate_check = f"GROUP BY {task_column} HAVING COUNT(*) > MAX({row_id_column}) - MIN({row_id_column}) + 1"
        for _ in range(STAGING_ATTEMPTS):
            staging = self._sibling(uuid.uuid4().hex[:12])
            try:
                self._write(tagged_df, staging)
                if not database.run(
                    f"SELECT COUNT(*) FROM {staging} {duplicate_check}"
                ):
                    yield staging
                    return
            finally:
                if database.has_table(staging):
                    database.run(f"DROP TABLE {staging}")
        raise RuntimeError(
            f"retried tasks repeated rows in {STAGING_ATTEMPTS} attempts to write to {self.name}"
        )

    def _write(self, df: DataFrame, table: str) -> None:
        df.write.jdbc(self.url, table, mode="append", properties=dict(self.options))

    def _ranges(self, spark: SparkSession) -> list[str]:
        """Build range predicates with roughly equal row counts.

        Partitions on the first numeric column, falling back to the length of the first string column.
        """
        schema = spark.read.jdbc(
            self.url, self.name, properties=dict(self.options)
        ).schema
        string_column = next(
            (
                column.name
                for column in schema
                if isinstance(column.dataType, StringType)
            ),
            None,
        )
        if not (numeric_column := _get_partition_column(schema)) and not string_column:
            return []
        key = (
            self.quoted(spark, numeric_column)
            if numeric_column
            else f"LENGTH({self.quoted(spark, string_column)})"
        )
        with _connect(spark, self.url, self.options) as database:
            n_rows, low, high = database.numbers(
                f"SELECT COUNT(*), MIN({key}), MAX({key}) FROM {self.name}"
            )
            if not -math.inf < low < high < math.inf:
                return []
            # Amounts are long-tailed, so space the histogram bin edges evenly on an approximately logarithmic scale.
            bin_edges = np.sinh(
                np.linspace(np.arcsinh(low), np.arcsinh(high), HISTOGRAM_BINS)
            )
            count_exprs = ", ".join(
                f"COUNT(CASE WHEN {key} <= {edge:.6E} THEN 1 END)" for edge in bin_edges
            )
            cumulative_counts = database.numbers(
                f"SELECT {count_exprs} FROM {self.name}"
            )
        default_partitions = max(
            math.ceil(n_rows / ROWS_PER_READ_TASK),
            spark.sparkContext.defaultParallelism,
        )
        ranks = np.linspace(
            0,
            cumulative_counts[-1],
            int(self.options.get("numPartitions", default_partitions)),
        )[1:-1]
        return build_range_predicates(
            key, np.interp(ranks, cumulative_counts, bin_edges).round(2).tolist()
        )


@dataclass(frozen=True)
class JdbcDatabase:
    """A relational database identified by its JDBC URL. ``options`` are the same as for :class:`JdbcTable`."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def create(self, spark: SparkSession) -> None:
        """Create the database if needed. For engines not in ``CREATE_DATABASE_OPTIONS``, it must already exist."""
        create_option = CREATE_DATABASE_OPTIONS.get(self.url.split(":")[1])
        with _connect(
            spark,
            self.url,
            {**self.options, create_option: "true"} if create_option else self.options,
        ):
            pass

    def table(self, name: str) -> JdbcTable:
        """Return a handle to the named table, which need not exist yet."""
        return JdbcTable(self.url, name, self.options)

    def read_all(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Read all non-system tables, keyed by table name."""
        with _connect(spark, self.url, self.options) as database:
            table_names = database.user_tables()
        quote = _get_dialect(spark, self.url).quoteIdentifier
        return {
            ".".join(parts): self.table(".".join(map(quote, parts))).read(spark)
            for parts in table_names
        }
