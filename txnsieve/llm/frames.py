"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnsieve.scratch import materialize_to_parquet
from txnsieve.session import session_setting

# A shuffle creates one block per pair of map and reduce tasks. Above this limit, each task handles more groups.
MAX_TASKS = 2**16


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's temporary columns."""
    return F.struct("*").alias("row")


def repartition_by_keys(df: DataFrame, n_tasks: int, *keys: Column | str) -> DataFrame:
    """Hash-partition by ``keys`` into ``n_tasks`` partitions, with at least one per core and at most ``MAX_TASKS``.

    Spark would otherwise size partitions by shuffle bytes, which are a poor estimate of the Python processing cost.
    """
    return df.repartition(
        min(max(n_tasks, df.sparkSession.sparkContext.defaultParallelism), MAX_TASKS),
        *keys
    )


def repartition_by_group(df: DataFrame, group_col: str, n_groups: int) -> DataFrame:
    """Assign each group id its own partition. Above ``MAX_TASKS`` groups, spread them evenly across partitions."""
    n_tasks = min(n_groups, MAX_TASKS)
    return df.repartitionById(n_tasks, (F.col(group_col) % n_tasks).cast("int"))


def written_and_released(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and let Spark clean up its upstream shuffle files immediately."""
    with session_setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return materialize_to_parquet(df)
