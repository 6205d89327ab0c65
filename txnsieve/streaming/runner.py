"""Helpers for starting streaming queries.

Each job resumes from its own checkpoint. Extra keyword arguments configure the trigger: with ``drain=True`` the job
processes all available messages and blocks until done. Otherwise it returns immediately and keeps consuming the
topic, with one micro-batch per ``interval`` (e.g. ``"1 minute"``), or as fast as possible if no interval is set.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from txnsieve import files


def start_stream(
    writer: DataStreamWriter,
    checkpoint: str,
    *,
    drain: bool = False,
    interval: str | None = None,
    table: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that writes to the configured sink, or to the catalog table ``table`` if given."""
    writer = writer.option("checkpointLocation", checkpoint)
    if drain:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    query = writer.toTable(table) if table else writer.start()
    if drain:
        query.awaitTermination()
    return query


def write_stream_to_files(
    stream: DataFrame, folder: str, format: str, checkpoint: str, **trigger
) -> StreamingQuery:
    """Append a stream to a directory with exactly-once semantics. Spark readers see only committed batches."""
    return start_stream(
        stream.writeStream.format(format).option("path", folder), checkpoint, **trigger
    )


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    *,
    mode: str = "append",
    **trigger,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and its batch ID, ``<job_id>-<epoch_id>``.

    A batch replayed after a failure keeps its ID, which lets tables skip it and keeps writes idempotent. IDs are
    unique across checkpoints, so multiple jobs can write to the same table.
    """
    job_id = files.load_or_compute(
        stream.sparkSession, f"{checkpoint}/job-id.json", lambda: uuid.uuid4().hex
    )
    writer = stream.writeStream.outputMode(mode).foreachBatch(
        lambda df, epoch_id: handler(df, f"{job_id}-{epoch_id}")
    )
    return start_stream(writer, checkpoint, **trigger)
