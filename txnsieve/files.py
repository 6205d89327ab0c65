"""File utilities for any Hadoop-compatible file system.

Outputs are written to a hidden temporary path and then renamed, so they require storage with atomic renames
(HDFS, NFS, or an object store with a hierarchical namespace). Existing paths are never overwritten.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import quote

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and its parents if missing, and return its fully qualified path."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as a percent-encoded URI, as PyArrow file systems expect."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def child_uri(parent_uri: str, name: str) -> str:
    """Return the URI of a directory entry, percent-encoding its name."""
    return f"{parent_uri}/{quote(name)}"


def list_names(spark: SparkSession, directory: str, prefix: str = "") -> list[str]:
    """Return the sorted entry names that start with ``prefix``, or an empty list if the directory is missing."""
    fs, hadoop_path = resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name.startswith(prefix))


def create_atomically(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Call ``write_fn`` on a temporary sibling path, then rename it to ``path``, which must not exist."""
    with draft_in(spark, path.rsplit("/", 1)[0]) as temp_path:
        write_fn(temp_path)
        commit_path(spark, temp_path, path)


@contextmanager
def draft_in(spark: SparkSession, directory: str) -> Iterator[str]:
    """Yield a temporary path in ``directory`` that readers ignore. Uncommitted output is deleted on exit."""
    temp_path = f"{directory}/_draft-{uuid.uuid4().hex}"
    try:
        yield temp_path
    finally:
        fs, hadoop_path = resolve_path(spark, temp_path)
        fs.delete(hadoop_path, True)


def commit_path(spark: SparkSession, temp_path: str, path: str) -> None:
    """Commit completed output by renaming ``temp_path`` to ``path``, which must not exist."""
    fs, target_path = resolve_path(spark, path)
    if fs.exists(target_path):
        raise FileExistsError(f"{path} was written by another job")
    fs.mkdirs(target_path.getParent())
    if not fs.rename(resolve_path(spark, temp_path)[1], target_path):
        raise OSError(f"could not rename {temp_path} to {path}")


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Atomically create a small JSON file."""

    def write_document(temp_path: str) -> None:
        fs, hadoop_path = resolve_path(spark, temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()

    create_atomically(spark, path, write_document)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def load_or_compute(
    spark: SparkSession, path: str, compute_fn: Callable[[], Any]
) -> Any:
    """Load the JSON value at ``path``, computing and saving it if missing so later calls and restarts reuse it."""
    if not exists(spark, path):
        write_json(spark, path, compute_fn())
    return read_json(spark, path)
