"""Sinks: the console, Kafka topics and a Parquet record archive.

``to_kafka`` publishes through Spark's Kafka connector. ``to_record_archive``
writes the same records in the broker envelope to Parquet, for pipelines
that archive what they publish and for environments without a broker; it
assigns partitions the way a keyed producer does, so one key always lands
in one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brook.streaming.run import start


def show_batch(df: DataFrame, batch_id: int, rows: int = 20, truncate: bool = True, label: str = "") -> None:
    """Print the first ``rows`` rows of a micro-batch result, as the console sink does."""
    print(f"-------------------------------------------\nBatch: {batch_id} {label}".rstrip())
    print("-------------------------------------------")
    df.show(rows, truncate)


def to_console(stream: DataFrame, checkpoint: str | None = None, mode: str = "append", rows: int = 20,
               truncate: bool = True, every: str | None = None, available_now: bool = False) -> StreamingQuery | None:
    """Print a result: every trigger's result for a stream, or the first ``rows`` rows of a table.

    A stream uses Spark's console sink and needs a checkpoint; a batch frame
    is shown once and returns None.
    """
    if not stream.isStreaming:
        stream.show(rows, truncate)
        return None
    return start(
        stream,
        checkpoint,
        mode,
        fmt="console",
        options={"numRows": str(rows), "truncate": str(truncate).lower()},
        every=every,
        available_now=available_now,
    )


def kafka_records(df: DataFrame, key: Column | str | None = None, value: Column | str = "value") -> DataFrame:
    """Project rows to the ``key``/``value`` shape a Kafka sink writes (UTF-8 bytes)."""
    value_col = F.col(value) if isinstance(value, str) else value
    cols = [value_col.cast("binary").alias("value")]
    if key is not None:
        key_col = F.col(key) if isinstance(key, str) else key
        cols.insert(0, key_col.cast("binary").alias("key"))
    return df.select(*cols)


def to_kafka(
    df: DataFrame,
    servers: str,
    topic: str,
    checkpoint: str | None = None,
    key: Column | str | None = None,
    value: Column | str = "value",
    available_now: bool = False,
) -> StreamingQuery | None:
    """Publish each row's ``value`` (and ``key``) to a Kafka topic.

    A stream needs a checkpoint and is delivered at least once; a batch frame
    is written once and returns None. Records with equal keys go to one
    partition by Kafka's default partitioner.
    """
    records = kafka_records(df, key, value)
    if df.isStreaming:
        return start(
            records,
            checkpoint,
            "append",
            fmt="kafka",
            options={"kafka.bootstrap.servers": servers, "topic": topic},
            available_now=available_now,
        )
    records.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None


def keyed_partition(key: Column, partitions: int, fallback: Column) -> Column:
    """Partition of a record: a hash of its key, or ``fallback`` for an unkeyed record."""
    return F.when(key.isNull(), F.pmod(fallback, F.lit(partitions))).otherwise(
        F.pmod(F.hash(key), F.lit(partitions))
    ).cast("int")


def archive_envelope(df: DataFrame, topic: str, partitions: int, key: Column | str | None, value: Column | str) -> DataFrame:
    """Rows in the broker envelope for ``topic``, as a keyed producer would publish them.

    Offsets are not assigned (a broker does that on append) and stay null.
    """
    value_col = F.col(value) if isinstance(value, str) else value
    key_col = F.lit(None).cast("binary") if key is None else (F.col(key) if isinstance(key, str) else key).cast("binary")
    return df.select(
        key_col.alias("key"),
        value_col.cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        keyed_partition(key_col, partitions, F.hash(value_col, F.spark_partition_id())).alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def to_record_archive(
    df: DataFrame,
    path: str,
    topic: str,
    checkpoint: str | None = None,
    partitions: int = 16,
    key: Column | str | None = None,
    value: Column | str = "value",
    available_now: bool = False,
) -> StreamingQuery | None:
    """Write records for ``topic`` to a Parquet archive, each with its topic partition.

    A stream goes through Spark's file sink, whose commit log makes each
    micro-batch appear exactly once, also after a restart from the
    checkpoint. A batch frame is appended once and returns None.
    """
    records = archive_envelope(df, topic, partitions, key, value)
    if df.isStreaming:
        return start(records, checkpoint, "append", fmt="parquet", path=path, available_now=available_now)
    records.write.mode("append").parquet(path)
    return None
