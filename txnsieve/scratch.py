"""Helpers to cache intermediate results, or write them to shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from txnsieve import files
from txnsieve.session import session_setting

CACHE_SETTINGS = {
    # These caches are read only a few times, so choosing a compression scheme per column costs more than it saves.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Let AQE size the partitions of a cached aggregate instead of using the fixed shuffle partition count.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
_settings_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="txnsieve-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory under the shared directory. It is deleted when the application exits."""
    path = files.make_folder(
        spark, f"{get_shared_dir(spark)}/txnsieve-{uuid.uuid4().hex}"
    )
    file_system, hadoop_path = files.resolve_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return path


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage. Use for aggregates that are read in full."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Use for large results that benefit from column pruning."""
    path = f"{create_scratch_dir(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the ``with`` block; lost partitions are recomputed."""
    with _settings_lock, ExitStack() as stack:
        for key, value in CACHE_SETTINGS.items():
            stack.enter_context(session_setting(df.sparkSession, key, value))
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def computed(df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`cached`, but populate the cache eagerly so that concurrent jobs do not each compute ``df``."""
    with cached(df):
        df.select().write.format("noop").mode("append").save()
        yield df
