"""Broker record sources.

``kafka_stream`` reads a live Kafka cluster through Spark's Kafka connector
(the ``spark-sql-kafka-0-10`` package must be on the classpath).
``archived_records`` reads records captured from a broker into Parquet files
with the same envelope, as a batch or as a stream; it accepts the same topic
selectors, so a job can be developed and replayed against an archive and run
unchanged against the live topics.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brook.sources.tables import input_bytes, spread
from brook.sources.text import watched_files

# Record envelope that Spark's Kafka source produces.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]


def selector_options(
    subscribe: str | list[str] | None = None,
    pattern: str | None = None,
    assign: dict[str, list[int]] | None = None,
) -> dict[str, str]:
    """Kafka source options for exactly one topic selector."""
    given = [s for s in (subscribe, pattern, assign) if s is not None]
    if len(given) != 1:
        raise ValueError("give exactly one of subscribe, pattern or assign")
    if subscribe is not None:
        topics = [subscribe] if isinstance(subscribe, str) else list(subscribe)
        return {"subscribe": ",".join(topics)}
    if pattern is not None:
        return {"subscribePattern": pattern}
    return {"assign": json.dumps({t: sorted(p) for t, p in assign.items()})}


def kafka_stream(
    spark: SparkSession,
    servers: str,
    subscribe: str | list[str] | None = None,
    pattern: str | None = None,
    assign: dict[str, list[int]] | None = None,
    starting_offsets: str = "latest",
    extra_options: dict[str, str] | None = None,
) -> DataFrame:
    """Stream records from Kafka topics chosen by name, pattern or assignment."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("startingOffsets", starting_offsets)
        .options(**selector_options(subscribe, pattern, assign))
    )
    if extra_options:
        reader = reader.options(**extra_options)
    return reader.load()


def selector_filter(
    subscribe: str | list[str] | None = None,
    pattern: str | None = None,
    assign: dict[str, list[int]] | None = None,
) -> Column:
    """Predicate on ``topic`` and ``partition`` equal to a Kafka topic selector.

    A pattern must match the whole topic name, as Kafka's subscription does.
    """
    selector_options(subscribe, pattern, assign)
    if subscribe is not None:
        topics = [subscribe] if isinstance(subscribe, str) else list(subscribe)
        return F.col("topic").isin(topics)
    if pattern is not None:
        return F.col("topic").rlike(f"^(?:{pattern})\\z")
    cond = F.lit(False)
    for topic, parts in assign.items():
        cond = cond | ((F.col("topic") == topic) & F.col("partition").isin(list(parts)))
    return cond


def archived_records(
    spark: SparkSession,
    path: str,
    subscribe: str | list[str] | None = None,
    pattern: str | None = None,
    assign: dict[str, list[int]] | None = None,
    stream: bool = False,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Broker records archived as Parquet files, as a batch or a stream.

    ``path`` is a file or a folder; ``file_glob`` picks files within a folder, or
    folders of files.
    Without a selector every record is returned. The filter on ``topic`` and
    ``partition`` is pushed into the Parquet scan.
    """
    if stream:
        reader = watched_files(spark, ENVELOPE, max_files_per_trigger, max_bytes_per_trigger)
    else:
        reader = spark.read.schema(ENVELOPE)
    files = f"{path.rstrip('/')}/{file_glob}" if file_glob else path
    df = reader.parquet(files).select(*ENVELOPE_COLUMNS)
    if any(s is not None for s in (subscribe, pattern, assign)):
        df = df.where(selector_filter(subscribe, pattern, assign))
    if stream:
        return df
    return spread(df, lambda: input_bytes(spark, path, file_glob))
