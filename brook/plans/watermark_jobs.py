"""Windowed event counts on streams, under Spark's event-time watermark.

Each job takes a stream of broker records and a folder for its checkpoint and
output, and resumes from that folder. Spark raises the watermark after every
micro-batch, and drops events for windows that it has passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brook.operators import events as E
from brook.operators.ordering import running_max
from brook.operators.windows import allow_lateness, windowed_counts
from brook.streaming.run import run_until_done, session_settings, start
from brook.streaming.sinks import show_batch
from brook.streaming.tables import BatchTable, VersionedTable
from brook.workspace import materialize

#: How far ahead of the broker an event may be stamped by ordinary skew. Well under the 5-second delay of the
#: watermark, so that such events, which move it too, leave room for those of exact clocks.
ORDINARY_SKEW_US = 2_000_000
#: Parts of the state where few executors have joined yet.
LEAST_STATE_PARTS = 16


def windowed_event_counts_stream(
    events: DataFrame, size: str = "2 seconds", slide: str = "1 second", delay: str = "5 seconds"
) -> DataFrame:
    """Windowed counts per event name under an event-time watermark.

    Run it in update mode for revisions as rows arrive, or in append mode to
    get each window once after the watermark passes its end.
    """
    timed = allow_lateness(events.where(F.col("event_time").isNotNull()), "event_time", delay)
    return windowed_counts(timed, "event_time", ["event_name"], size, slide)


def without_fast_clocks(events: DataFrame, tolerance_us: int = 0) -> DataFrame:
    """Events stamped at most ``tolerance_us`` after the broker got them.

    One producer whose clock runs ahead would move the watermark past everyone
    else's events; setting its events aside first keeps those of the others.
    """
    return events.where(F.unix_micros("event_time") <= F.unix_micros("record_time") + tolerance_us)


def state_parts(spark: SparkSession) -> int:
    """Parts of a windowed count's state: one for each core, and no more than the session's shuffle partitions.

    Only open windows are kept, already added up by the tasks that read the
    events, while every part costs each batch a few files.
    """
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(LEAST_STATE_PARTS, spark.sparkContext.defaultParallelism))


def _run_counts(counts: DataFrame, folder: str, mode: str, console: bool = True) -> DataFrame:
    """Run a windowed count to the end of its input; the last count of each window and name."""
    table = BatchTable(f"{folder}/counts")

    def on_batch(df: DataFrame, batch_id: int) -> None:
        table.write(df, batch_id)
        if console:
            show_batch(table.read_latest(df.sparkSession), batch_id, label="events per window")

    spark = counts.sparkSession
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(state_parts(spark))}):
        query = start(counts, f"{folder}/checkpoint", mode, foreach_batch=on_batch, available_now=True)
    run_until_done(query)
    # An update only ever raises a count, so the largest is the last.
    return table.read_all(counts.sparkSession).groupBy("window_start", "window_end", "event_name").agg(F.max("n").alias("n"))


def windowed_event_report(records: DataFrame, folder: str, guarded: bool = False) -> DataFrame:
    """Events per name in 2-second windows sliding by 1 second, printed as they change (update mode)."""
    events = E.decode_events(records)
    return _run_counts(windowed_event_counts_stream(without_fast_clocks(events, ORDINARY_SKEW_US) if guarded else events), folder, "update")


def windowed_event_counts_append(records: DataFrame, folder: str) -> DataFrame:
    """The same counts, each window once after the watermark has passed its end (append mode)."""
    return _run_counts(windowed_event_counts_stream(E.decode_events(records)), folder, "append", console=False)


def watermark_drop_audit(records: DataFrame, everything: DataFrame, folder: str, guarded: bool = False) -> DataFrame:
    """Per event name: events with a time, how many a 5-second watermark rejected, and their share.

    ``everything`` holds the stream's records as a batch. What the stream
    counted in windows that do not overlap is taken from all there are.
    """
    def keep(events: DataFrame) -> DataFrame:
        return without_fast_clocks(events, ORDINARY_SKEW_US) if guarded else events

    counts = windowed_event_counts_stream(keep(E.decode_events(records)), "1 second", "1 second")
    counted = _run_counts(counts, folder, "update", console=False).groupBy("event_name").agg(F.sum("n").alias("counted"))
    timed = keep(E.decode_events(everything)).where(F.col("event_time").isNotNull())
    total = timed.groupBy("event_name").agg(F.count(F.lit(1)).alias("events"))
    same = total["event_name"].eqNullSafe(counted["event_name"])
    rejected = F.col("events") - F.coalesce("counted", F.lit(0))
    audit = total.join(counted, same, "left").select(total["event_name"], "events", rejected.alias("rejected"))
    return audit.withColumn("rejected_share", F.col("rejected") / F.col("events"))


def windowed_counts_by_source(records: DataFrame, folder: str, delay_us: int = 5_000_000) -> DataFrame:
    """Events per name in 2-second windows sliding by 1 second, with a watermark for each producer (``source``).

    An event is late for a window if its own producer had sent, at an earlier
    record time, an event stamped ``delay_us`` or more past the window's end.
    Other producers' clocks play no part. Records must arrive in order of
    record time. Between batches, a table under ``folder`` keeps one row for
    each producer, so the job resumes.
    """
    spark = records.sparkSession
    counts = BatchTable(f"{folder}/counts")
    clocks = VersionedTable(f"{folder}/clocks", T.StructType(
        [T.StructField("source", T.StringType()), *[T.StructField(c, T.LongType()) for c in ("at_us", "high_us", "before_us")]]))

    def on_batch(df: DataFrame, batch_id: int) -> None:
        events = df.where(F.col("event_time").isNotNull()).select(
            "source", "event_name", "event_time", F.unix_micros("record_time").alias("at_us")).persist()
        known = clocks.latest_before(spark, batch_id)
        highs = (
            events.select("source", "at_us", F.unix_micros("event_time").alias("high_us"))
            .unionByName(known.select("source", "at_us", "high_us"))
            .unionByName(known.where("before_us is not null").select("source", F.col("at_us") - 1, "before_us").toDF("source", "at_us", "high_us"))
            .groupBy("source", "at_us").agg(F.max("high_us").alias("high_us"))
        )
        # The latest event time that each producer had sent before each record time.
        clock = materialize(running_max(highs, ["source"], "at_us", F.col("high_us"), "before_us", inclusive=False))
        timed = events.join(clock.select("source", "at_us", "before_us"), ["source", "at_us"], "left")
        placed = timed.select("event_name", "before_us", F.window("event_time", "2 seconds", "1 second").alias("w"))
        in_time = placed.where(F.col("before_us").isNull() | (F.col("before_us") < F.unix_micros("w.end") + delay_us))
        grouped = in_time.groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "event_name")
        counts.write(grouped.agg(F.count(F.lit(1)).alias("n")), batch_id)
        latest = clock.groupBy("source").agg(F.max(F.struct("at_us", "high_us", "before_us")).alias("c")).select("source", "c.*")
        clocks.apply(latest, batch_id, lambda previous, batch: batch)
        events.unpersist()

    decoded = E.decode_events(records, keep=["source"])
    run_until_done(start(decoded, f"{folder}/checkpoint", "append", foreach_batch=on_batch, available_now=True))
    return counts.read_all(spark).groupBy("window_start", "window_end", "event_name").agg(F.sum("n").alias("n"))
