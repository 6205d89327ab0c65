"""Reader for CSV exports with inconsistent headers.

The header is a file's first line with a non-space character. Columns are mapped by position, so header names do not
matter, and a file whose header has fewer than seven fields cannot be mapped and is rejected. Fields may be
quoted, with embedded quotes escaped by doubling; backslash is not an escape character.

Lines are read as text and split with column expressions, because Spark's CSV reader drops tab-only lines and fails on
very wide lines. Executors read headers through PyArrow, which stops after the header, so the files must be on a
file system that PyArrow can also access.
"""

import logging
from collections.abc import Iterator
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsieve import files
from txnsieve.functions.amounts import DECIMAL_NUMBER, parse_number
from txnsieve.functions.expressions import array_literal, with_columns_once
from txnsieve.operators.skew import broadcast_if_small
from txnsieve.schemas import TRANSACTION_FIELDS
from txnsieve.scratch import checkpoint_dataframe
from txnsieve.session import pickle_module_by_value
from txnsieve.sinks.tables import Table
from txnsieve.sources.literal import create_dataframe
from txnsieve.sources.text_files import (
    HIDDEN_PREFIXES,
    file_name,
    list_file_infos,
    read_lines_in_byte_range,
    open_text,
)

pickle_module_by_value(__name__)
log = logging.getLogger(__name__)

# Matches one field and its trailing comma.
FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
# Column types from narrowest to widest.
COLUMN_TYPES = ("bigint", "double", "string")
FILE_SCHEMA = "file_path string, file_name string"
SPLIT_SCHEMA = f"{FILE_SCHEMA}, file_block_start bigint"
SPLIT_BYTES = 32 * 2**20
# Maximum number of rejected files to exclude with a filter. Above this, an anti join is used.
MAX_FILTERED_FILES = 100
LINES_PER_BATCH = 10_000


class CsvExports:
    """Reads the CSV files at a path, which may be a file, a directory or a glob pattern.

    In a directory, files starting with a dot or an underscore are skipped as metadata unless they end in ``.csv``.
    Rejected files are appended to the ``rejected`` table if one is given, and logged individually otherwise.
    """

    def __init__(self, spark: SparkSession, path: str, rejected: Table | None = None):
        self.spark = spark
        self.path = path
        self.rejected = rejected

    @cached_property
    def headers(self) -> DataFrame:
        """One row per file that has a header: ``file_path``, ``file_name``, ``header`` and its ``n_fields``."""
        files_df = (
            self.spark.read.format("binaryFile")
            .load(self.path)
            .select("_metadata.file_path", file_name())
        )
        if self._hidden_splits is not None:
            files_df = files_df.union(
                self._hidden_splits.filter("file_block_start = 0").select(
                    *files_df.columns
                )
            )
        headers_df = files_df.mapInArrow(
            _read_headers, f"{FILE_SCHEMA}, header string"
        ).dropna()
        return checkpoint_dataframe(
            headers_df.withColumn(
                "n_fields", F.size(_split_raw_fields(F.col("header")))
            )
        )

    def rejected_files(self) -> DataFrame:
        """Return the rows of :attr:`headers` with too few fields for the transaction schema."""
        return self.headers.filter(F.col("n_fields") < len(TRANSACTION_FIELDS))

    def records(self) -> DataFrame:
        """Parse each data line of the accepted files into ``file_name``, the seven transaction fields and ``status``.

        ``status`` is ``short`` (fewer than seven fields), ``bad_amount`` (the amount is not a finite number)
        or ``loaded``. Empty fields become null and values are not trimmed. Every rejected file is reported.
        """
        n_fields = len(TRANSACTION_FIELDS)
        lines_df = self._without_rejected(self._body_lines())
        tokenized_df = with_columns_once(
            lines_df, {"raw": _split_raw_fields(F.col("line"), n_fields + 1)}
        )
        fields = {
            name: _unquote_field(F.get("raw", index))
            for index, name in enumerate(TRANSACTION_FIELDS)
        }
        amount_columns = {
            "amount_text": F.col("amount"),
            "amount": parse_number(F.col("amount")),
        }
        status = (
            F.when(F.size("raw") < n_fields, "short")
            .when(
                F.col("amount_text").isNotNull() & F.col("amount").isNull(),
                "bad_amount",
            )
            .otherwise("loaded")
        )
        typed_df = tokenized_df.withColumns(fields).withColumns(amount_columns)
        return typed_df.select("file_name", *TRANSACTION_FIELDS, status.alias("status"))

    def infer_columns(self) -> DataFrame:
        """Return one row per file and header field, with its name, target field, non-null count and inferred type.

        Types are inferred separately for each file, without sampling. Rejected files are included.
        """
        value = _unquote_field(F.col("raw"))
        stats_df = (
            self._body_lines()
            .select(
                "file_path",
                F.posexplode(_split_raw_fields(F.col("line"))).alias("position", "raw"),
            )
            .filter(value.isNotNull())
            .groupBy("file_path", "position")
            .agg(
                F.count("*").alias("n_filled"),
                F.max(_infer_type_index(value)).alias("type_no"),
            )
        )
        columns_df = self.headers.select(
            "file_path",
            "file_name",
            "n_fields",
            F.posexplode(_split_raw_fields(F.col("header"))).alias("position", "raw"),
        )
        target_name = F.get(array_literal(TRANSACTION_FIELDS, "string"), "position")
        return columns_df.join(stats_df, ["file_path", "position"], "left").select(
            "file_name",
            (F.col("position") + 1).alias("position_no"),
            value.alias("header_name"),
            F.when(F.col("n_fields") >= len(TRANSACTION_FIELDS), target_name).alias(
                "target_name"
            ),
            F.coalesce("n_filled", F.lit(0)).alias("n_filled"),
            F.coalesce(
                F.get(array_literal(COLUMN_TYPES, "string"), "type_no"), F.lit("string")
            ).alias("data_type"),
        )

    @cached_property
    def _hidden_splits(self) -> DataFrame | None:
        """Input splits of ``SPLIT_BYTES`` for the CSV files that Spark's readers skip as hidden."""
        entries = list_file_infos(self.spark, self.path)
        sizes = {
            entry.base_name: entry.size
            for entry in entries
            if entry.is_file and _is_hidden(entry.base_name)
        }
        if not sizes:
            return None
        base_uri = files.as_uri(self.spark, self.path)
        splits = (
            (files.child_uri(base_uri, name), name, start, start + SPLIT_BYTES)
            for name, size in sizes.items()
            for start in range(0, size, SPLIT_BYTES)
        )
        return create_dataframe(
            self.spark, splits, f"{SPLIT_SCHEMA}, file_block_end bigint"
        )

    def _body_lines(self) -> DataFrame:
        """Return ``file_path``, ``file_name`` and ``line``, skipping headers and empty or space-only lines."""
        lines_df = self.spark.read.text(self.path).select(
            "_metadata.file_path",
            file_name(),
            "_metadata.file_block_start",
            F.col("value").alias("line"),
        )
        if self._hidden_splits is not None:
            lines_df = lines_df.union(
                self._hidden_splits.mapInArrow(
                    _read_lines, f"{SPLIT_SCHEMA}, line string"
                )
            )
        # A task reads each split's lines in order, so the header is the first line of a file's first split.
        is_split_start = F.arrow_udf(
            _differs_from_previous, "boolean"
        ).asNondeterministic()
        is_header = is_split_start(F.xxhash64("file_path", "file_block_start")) & (
            F.col("file_block_start") == 0
        )
        flagged_df = lines_df.filter(F.trim("line") != "").withColumn(
            "is_header", is_header
        )
        return flagged_df.filter(~F.col("is_header")).select(
            "file_path", "file_name", "line"
        )

    def _without_rejected(self, lines_df: DataFrame) -> DataFrame:
        """Report the rejected files and filter out their lines."""
        rejected_df = self.rejected_files().select("file_path", "file_name")
        first_rows = rejected_df.orderBy("file_path").take(MAX_FILTERED_FILES + 1)
        use_filter = len(first_rows) <= MAX_FILTERED_FILES
        if self.rejected:
            self.rejected.append(self.rejected_files())
        else:
            for row in first_rows if use_filter else rejected_df.toLocalIterator():
                log.warning(
                    "rejected a CSV file with fewer than seven columns: %s",
                    row.file_name,
                )
        if use_filter:
            return lines_df.filter(
                ~F.col("file_path").isin([row.file_path for row in first_rows])
            )
        return lines_df.join(broadcast_if_small(rejected_df), "file_path", "left_anti")


def _is_hidden(name: str) -> bool:
    """Check for a CSV file that Spark skips as hidden. Spark does read names that start with ``_`` and have ``=``."""
    is_skipped = name.startswith(HIDDEN_PREFIXES) and (
        name.startswith(".") or "=" not in name
    )
    return is_skipped and name.lower().endswith(".csv")


def _split_raw_fields(line: Column, limit: int = -1) -> Column:
    """Split a line into fields, preserving quotes. ``limit`` caps the field count only for lines without quotes."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(FIELD_PATTERN)
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(
        F.split(line, ",", limit)
    )


def _unquote_field(raw: Column) -> Column:
    unquoted = F.replace(
        F.substring(raw, 2, F.length(raw) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = raw.startswith('"') & raw.endswith('"') & (raw != '"')
    return F.when(raw.isin("", '""'), None).when(is_quoted, unquoted).otherwise(raw)


def _infer_type_index(value: Column) -> Column:
    return (
        F.when(value.rlike(r"\A[+-]?\d{1,18}\z"), COLUMN_TYPES.index("bigint"))
        .when(
            value.rlike(DECIMAL_NUMBER) | (value == "NaN"), COLUMN_TYPES.index("double")
        )
        .otherwise(COLUMN_TYPES.index("string"))
    )


def _differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    previous_key = None
    for batch in batches:
        keys = batch.to_numpy()
        yield pa.array(np.append(keys[0] != previous_key, keys[1:] != keys[:-1]))
        previous_key = keys[-1]


def _read_header(uri: str) -> str | None:
    with open_text(uri) as file:
        return next(
            (line.removesuffix("\n") for line in file if line.strip(" \n")), None
        )


def _read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "header",
            pa.array(map(_read_header, batch["file_path"].to_pylist()), pa.string()),
        )


def _read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        line_iter = read_lines_in_byte_range(
            split["file_path"], split["file_block_start"], split.pop("file_block_end")
        )
        while lines := list(islice(line_iter, LINES_PER_BATCH)):
            metadata_columns = {
                name: pa.repeat(value, len(lines)) for name, value in split.items()
            }
            yield pa.record_batch({**metadata_columns, "line": lines})
