"""Starting, draining and stopping streaming queries.

``start`` is the single place where a streaming frame meets a sink: it sets
the output mode, the trigger and the checkpoint, so a restarted query resumes
from committed offsets and state instead of rereading its input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

BatchFn = Callable[[DataFrame, int], None]

# Keeps aggregation state on the executors' disks, and writes only changes to the checkpoint.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Settings of the session for as long as the block runs."""
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def start(
    stream: DataFrame,
    checkpoint: str,
    mode: str = "append",
    foreach_batch: BatchFn | None = None,
    fmt: str | None = None,
    path: str | None = None,
    partition_by: list[str] | None = None,
    every: str | None = None,
    available_now: bool = False,
    options: dict[str, str] | None = None,
    name: str | None = None,
    disk_state: bool = False,
) -> StreamingQuery:
    """Start ``stream`` into a sink and return the running query.

    Give either ``foreach_batch`` (called with each micro-batch and its id) or
    a sink format ``fmt`` with an optional ``path``. ``every`` runs a trigger
    on that processing-time interval; ``available_now`` processes what is
    there, in as many batches as the source limits allow, and stops.

    ``disk_state`` keeps aggregates such as running word counts in RocksDB, so
    they may outgrow the executors' memory. A checkpoint remembers which store it
    was written with; a restart goes on with that one.
    """
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if options:
        writer = writer.options(**options)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    elif fmt:
        writer = writer.format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    # A query copies the session's settings when it starts.
    with session_settings(stream.sparkSession, DISK_STATE if disk_state else {}):
        return writer.start(path) if path else writer.start()


def drain(query: StreamingQuery, stop: bool = True) -> StreamingQuery:
    """Wait until ``query`` has processed all input available now, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        if stop:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def run_until_done(query: StreamingQuery) -> StreamingQuery:
    """Block until a query started with ``available_now`` finishes; surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def run(
    stream: DataFrame,
    checkpoint: str,
    mode: str = "append",
    foreach_batch: BatchFn | None = None,
    fmt: str | None = None,
    path: str | None = None,
    every: str | None = None,
    bounded: bool = False,
    **kwargs,
) -> StreamingQuery:
    """Start a stream and keep it running until it stops or fails.

    ``every`` sets a processing-time trigger (the query runs until stopped);
    ``bounded`` processes the input available now and returns when done.
    """
    query = start(stream, checkpoint, mode, foreach_batch=foreach_batch, fmt=fmt, path=path,
                  every=None if bounded else every, available_now=bounded, **kwargs)
    return run_until_done(query)
