"""Helpers for SparkSession creation, configuration and concurrent job submission."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM does not JIT-compile methods over 8000 bytes, and models with many centroids can generate them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Account profiles outgrow the executors' heap, so streaming state is kept on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
MAX_CONCURRENT_JOBS = 8


def build_session(
    app_name: str = "txnsieve", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. Master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def pickle_module_by_value(module_name: str) -> None:
    """Pickle a module's code with the tasks that use it, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


@contextmanager
def session_setting(
    spark: SparkSession, key: str, value: object | None
) -> Iterator[None]:
    """Override a session setting for the duration of the ``with`` block; ``None`` leaves it unchanged."""
    previous_value = spark.conf.get(key)
    if value is not None:
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits parallel file listing to one task per core instead of one per path."""
    n_cores = spark.sparkContext.defaultParallelism
    return session_setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", n_cores
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently to use cores that a single job would leave idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
