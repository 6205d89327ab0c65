"""Utilities for listing a directory and reading its files as raw text.

Names starting with a dot or an underscore indicate in-progress or metadata files. These are listed, but not read.
"""

import io
import re
from collections.abc import Iterator
from urllib.parse import quote

from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsieve import files
from txnsieve.functions.text import decode_utf8
from txnsieve.session import pickle_module_by_value
from txnsieve.sources.literal import create_dataframe
from txnsieve.sources.topics import MAX_BATCH_BYTES

pickle_module_by_value(__name__)

HIDDEN_PREFIXES = (".", "_")
BUFFER_BYTES = 2**20
ENTRY_SCHEMA = "entry_name string, is_folder boolean, is_hidden boolean, n_bytes bigint, modified timestamp"


def _resolve_arrow_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow file system and path."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", quote(uri, safe="%:/@")))


def open_text(uri: str) -> io.TextIOBase:
    """Open a file as a lazily read UTF-8 text stream. Also works on executors."""
    file_system, path = _resolve_arrow_filesystem(uri)
    return io.TextIOWrapper(
        file_system.open_input_stream(path), encoding="utf-8-sig", errors="replace"
    )


def read_lines_in_byte_range(uri: str, start: int, end: int) -> Iterator[str]:
    """Yield the complete lines of an uncompressed UTF-8 file that begin in the byte range ``[start, end)``."""
    file_system, path = _resolve_arrow_filesystem(uri)
    with file_system.open_input_file(path) as file:
        offset = file.seek(max(start - 1, 0))
        # Latin-1 uses one byte per character, so line lengths can be summed to track the byte offset.
        for raw_line in io.TextIOWrapper(
            io.BufferedReader(file, BUFFER_BYTES), encoding="latin-1", newline=""
        ):
            if offset >= end:
                return
            if offset >= start:
                yield raw_line.rstrip("\r\n").encode("latin-1").decode(
                    "utf-8" if offset else "utf-8-sig", "replace"
                )
            offset += len(raw_line)


def list_file_infos(spark: SparkSession, path: str) -> list[FileInfo]:
    """List a directory non-recursively, or return an empty list if ``path`` is not a directory.

    Uses PyArrow because Spark's listing omits empty and hidden files, and Hadoop's omits files named like checksums.
    """
    file_system, resolved_path = _resolve_arrow_filesystem(files.as_uri(spark, path))
    is_dir = file_system.get_file_info(resolved_path).type == FileType.Directory
    return file_system.get_file_info(FileSelector(resolved_path)) if is_dir else []


def file_name() -> Column:
    """Return the decoded name of each row's source file, which Spark reports percent-encoded."""
    encoded = F.col("_metadata.file_name")
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.when(encoded.contains("%"), decoded).otherwise(encoded).alias("file_name")


def _exclude_hidden_files(df: DataFrame) -> DataFrame:
    return df.filter(~F.substring("_metadata.file_name", 1, 1).isin(*HIDDEN_PREFIXES))


def list_folder(spark: SparkSession, path: str) -> DataFrame:
    """Return one ``ENTRY_SCHEMA`` row per file or subdirectory directly under ``path``, without opening any."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"there is no folder {path}")
    entries = (
        (
            entry.base_name,
            not entry.is_file,
            entry.base_name.startswith(HIDDEN_PREFIXES),
            entry.size,
            entry.mtime,
        )
        for entry in list_file_infos(spark, path)
    )
    return create_dataframe(spark, entries, ENTRY_SCHEMA)


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as one row with its size, line count and text. Use :func:`read_lines` for very large files."""
    empty_files_df = (
        list_folder(spark, path)
        .filter("n_bytes = 0 AND NOT is_hidden")
        .selectExpr("entry_name", "0", "0", "''")
    )
    n_newlines = F.octet_length("content") - F.octet_length(
        F.replace("content", F.lit("\n"))
    )
    n_unterminated_lines = (~F.col("content").endswith("\n")).cast("bigint")
    return (
        _exclude_hidden_files(spark.read.format("binaryFile").load(path))
        .select(
            file_name(),
            F.col("length").alias("n_bytes"),
            decode_utf8(F.col("content")).alias("content"),
        )
        .select(
            "file_name",
            "n_bytes",
            (n_newlines + n_unterminated_lines).alias("n_lines"),
            "content",
        )
        .union(empty_files_df)
    )


def read_lines(spark: SparkSession, path: str, *, streaming: bool = False) -> DataFrame:
    """Read each line as ``file_name`` and ``line_text``. In streaming mode, each file is read once, on arrival."""
    reader = (
        spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        if streaming
        else spark.read
    )
    return _exclude_hidden_files(reader.text(path)).select(
        file_name(), F.col("value").alias("line_text")
    )
