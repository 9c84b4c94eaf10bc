"""Streaming jobs over the captured broker topics and socket lines.

Each job reads its input folder with Spark's file stream source (the
captured records stand in for the live source; the same transforms run on
``kafka_stream`` or ``socket_stream`` frames), starts a checkpointed
Structured Streaming query, drains what is available and returns the sink's
contents as a batch DataFrame. Checkpoints and sinks live in a fresh folder
under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brook.functions.events import encode_payload
from brook.functions.repair import lenient_fields
from brook.functions.time import bucket_index, floor_time
from brook.operators import events as E
from brook.operators import lag as L
from brook.operators import records as R
from brook.operators import words as W
from brook.operators.sketches import heavy_hitters, misra_gries_merge
from brook.operators.trends import rate_alerts, rising_words
from brook.operators.windows import by_window, windowed_counts, windows_of_slices
from brook.plans.event_jobs import archive_rows
from brook.sources.broker import archived_records
from brook.sources.tables import stream_table
from brook.streaming.run import drain, run_until_done, start
from brook.streaming.sinks import show_batch, to_record_archive
from brook.streaming.tables import BatchTable, VersionedTable, add_counts, one_row_per_key
from brook.workspace import run_folder

# Chat topics of the sentence stream.
CHAT_TOPICS = ["chat.lines", "chat.lines.support"]


def _records_stream(spark: SparkSession, data_dir: str, table: str = "event_records", **selector) -> DataFrame:
    return archived_records(spark, data_dir, stream=True, file_glob=f"{table}*.parquet", **selector)


def _socket_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "socket_lines")


def _run(stream: DataFrame, checkpoint: str, mode: str, on_batch, every: str | None = None, disk_state: bool = False) -> None:
    """Run to the end of the available input: at a fixed interval if ``every`` is set."""
    if every:
        drain(start(stream, checkpoint, mode, foreach_batch=on_batch, every=every, disk_state=disk_state))
    else:
        run_until_done(start(stream, checkpoint, mode, foreach_batch=on_batch, available_now=True, disk_state=disk_state))


def running_table(counts: DataFrame, folder: str, keys: list[str], **values: Callable[[str], Column]) -> DataFrame:
    """Run (or resume) a running aggregate in update mode; the latest value of every key.

    A trigger writes only the keys that it changed. ``values`` tells how each
    column's latest value is found among those written, such as ``F.max`` for a
    count, which only grows. The state is kept on disk, so there may be more keys
    than the executors' memory holds.
    """
    table = BatchTable(f"{folder}/result", counts.schema, one_row_per_key(keys, **values))
    _run(counts, f"{folder}/checkpoint", "update", table.write, disk_state=True)
    return table.read_all(counts.sparkSession)


def _complete_snapshot(
    stream: DataFrame,
    folder: str,
    console: bool = True,
    restarts: int = 0,
    every: str | None = None,
    disk_state: bool = False,
) -> BatchTable:
    """Run a complete-mode aggregate, storing each trigger's full result and printing it."""
    table = BatchTable(f"{folder}/result", stream.schema)
    store = table.snapshot_writer()

    def on_batch(df: DataFrame, batch_id: int) -> None:
        store(df, batch_id)
        if console:
            show_batch(table.read_latest(df.sparkSession), batch_id)

    for _ in range(restarts + 1):
        _run(stream, f"{folder}/checkpoint", "complete", on_batch, every, disk_state)
    return table


# Words -------------------------------------------------------------------------------------------


def report_word_counts(lines: DataFrame, folder: str) -> DataFrame:
    """Running count of every word of a stream of lines (``value``), printed on each trigger; resumes from ``folder``."""
    return _complete_snapshot(W.word_counts(W.explode_words(lines)), folder, disk_state=True).read_latest(lines.sparkSession)


def running_word_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of every socket word since the query began (complete mode, printed)."""
    return report_word_counts(_socket_stream(spark, data_dir), run_folder(spark, "running_word_report"))


def topic_word_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word count over the chat topics, subscribed by name (complete mode, printed)."""
    lines = W.record_lines(_records_stream(spark, data_dir, "sentence_records", subscribe=CHAT_TOPICS))
    return report_word_counts(lines, run_folder(spark, "topic_word_report"))


def restart_running_word_counts(spark: SparkSession, data_dir: str, restarts: int = 2) -> DataFrame:
    """Running word count over the chat records, stopped and restarted from its checkpoint."""
    folder = run_folder(spark, "restart_running_word_counts")
    for _ in range(restarts + 1):
        result = resume_word_counts(_records_stream(spark, data_dir, "sentence_records"), folder)
    return result


def resume_word_counts(records: DataFrame, folder: str) -> DataFrame:
    """Run (or resume) the running word count of a record stream, kept under ``folder``.

    Processes what the source holds now and stops; the checkpoint records
    the offsets and the counts, so the next call reads only new records.
    Returns the counts so far.
    """
    return running_table(W.word_counts(W.explode_words(W.record_lines(records))), folder, ["word"], n=F.max)


def resume_event_counts(records: DataFrame, folder: str) -> DataFrame:
    """Run (or resume) the running count per event name of a record stream, kept under ``folder``."""
    counts = E.event_counts(E.decode_events(records))
    return _complete_snapshot(counts, folder, console=False).read_latest(records.sparkSession)


def word_count_table_merge(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Word counts of each micro-batch merged into a stored word-keyed table.

    A batch writes its own words only; earlier batches are folded into totals
    now and then. A retried batch replaces what it wrote, so nothing counts twice.
    """
    lines = W.record_lines(_records_stream(spark, data_dir, "sentence_records"))
    words = W.explode_words(lines)
    folder = folder or run_folder(spark, "word_count_table_merge")
    table = BatchTable(f"{folder}/word_counts", T.StructType(
        [T.StructField("word", T.StringType()), T.StructField("n", T.LongType())]), one_row_per_key(["word"], n=F.sum))
    _run(words, f"{folder}/checkpoint", "append", lambda df, batch_id: table.write(W.word_counts(df), batch_id))
    return table.read_all(spark)


def per_batch_counts(stream: DataFrame, folder: str, keys: list, label: str, every: str = "1 second") -> DataFrame:
    """Counts within each micro-batch, grouped by ``keys``; nothing is carried between batches.

    Returns all of them, added up where several batches hold the same keys.
    """
    kept = stream.select(*keys)
    table = BatchTable(f"{folder}/result", T.StructType([*kept.schema.fields, T.StructField("n", T.LongType())]),
                       one_row_per_key(kept.columns, n=F.sum))

    def on_batch(df: DataFrame, batch_id: int) -> None:
        table.write(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")), batch_id)
        show_batch(table.read_latest(df.sparkSession), batch_id, label=label)

    _run(stream, f"{folder}/checkpoint", "append", on_batch, every)
    return table.read_all(stream.sparkSession)


def word_counts_per_batch(lines: DataFrame, folder: str, every: str = "1 second") -> DataFrame:
    """Count words within each micro-batch only (``batch_id`` is the trigger), printing each batch.

    Nothing carries over between batches; the per-batch counts are kept in
    ``folder`` and returned with their batch id.
    """
    table = BatchTable(f"{folder}/result")

    def on_batch(df: DataFrame, batch_id: int) -> None:
        counts = W.word_counts(W.explode_words(df)).withColumn("batch_id", F.lit(batch_id).cast("long"))
        table.write(counts.select("batch_id", "word", "n"), batch_id)
        show_batch(table.read_latest(df.sparkSession), batch_id, label="word counts")

    _run(lines, f"{folder}/checkpoint", "append", on_batch, every)
    return table.read_all(lines.sparkSession)


def micro_batch_word_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of socket lines within each one-second arrival batch, printed every second."""
    words = W.explode_words(_socket_stream(spark, data_dir), keep=[floor_time("timestamp", 1).alias("batch_start")])
    # A batch is an arrival second; one that straddled two triggers is added up.
    return per_batch_counts(words, run_folder(spark, "micro_batch_word_report"), ["batch_start", "word"], "word counts")


def by_second_then_minute(counts: DataFrame) -> DataFrame:
    """Counts of words per second for the last hour, and per minute before it.

    ``counts`` has ``period_start, period_s`` (1 or 60), ``word`` and ``n``. The last hour
    is the minute of the latest period and the 59 before it. Since that only moves
    on, counts may be folded at any time and in any parts.
    """
    latest = counts.agg(F.max(F.unix_seconds("period_start"))).first()[0] or 0
    old = F.unix_seconds("period_start") < (latest // 60 - 59) * 60
    period = [F.when(old, floor_time("period_start", 60)).otherwise(F.col("period_start")).alias("period_start"),
              F.when(old, 60).otherwise(F.col("period_s")).cast("int").alias("period_s")]
    return counts.groupBy(*period, "word").agg(F.sum("n").alias("n"))


def report_word_history(lines: DataFrame, folder: str) -> DataFrame:
    """Word counts of a stream of lines (``value``, ``timestamp``), by second for the last hour and by minute before it.

    Every second the counts of what arrived are stored and printed. Older batches
    are folded together, and their seconds into minutes, so the report may run for
    weeks. Resumes from ``folder``.
    """
    seconds = [floor_time("timestamp", 1).alias("period_start"), F.lit(1).alias("period_s")]
    table = BatchTable(f"{folder}/periods", "period_start timestamp, period_s int, word string, n long", by_second_then_minute)

    def on_batch(df: DataFrame, batch_id: int) -> None:
        table.write(W.word_counts(W.explode_words(df, keep=["timestamp"]), by=seconds), batch_id)
        show_batch(table.read_latest(df.sparkSession), batch_id, label="word counts")

    _run(lines, f"{folder}/checkpoint", "append", on_batch, every="1 second")
    return table.read_all(lines.sparkSession)


def word_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Socket words per second for the last hour, and per minute before it."""
    return report_word_history(_socket_stream(spark, data_dir), run_folder(spark, "word_report_history"))


def windowed_running_counts(words: DataFrame, folder: str, time_col: str, console: bool = False) -> DataFrame:
    """Running counts of words per 10-second window sliding by 5 seconds, resumed from ``folder``.

    The stream counts each word once, in the 5 seconds it belongs to, and a
    trigger writes only the counts that it changed. Two neighbouring ones make a
    window. With ``console``, each trigger prints the first windows so far.
    """
    spark = words.sparkSession
    slices = windowed_counts(words, time_col, ["word"], "5 seconds").drop("window_end").withColumnRenamed("window_start", "slice")
    table = BatchTable(f"{folder}/slices", slices.schema, one_row_per_key(["slice", "word"], n=F.max))

    def windows() -> DataFrame:
        return windows_of_slices(table.read_all(spark), ["word"], "10 seconds", "5 seconds")

    def on_batch(df: DataFrame, batch_id: int) -> None:
        table.write(df, batch_id)
        if console:
            show_batch(by_window(windows(), "word").limit(20), batch_id)

    _run(slices, f"{folder}/checkpoint", "update", on_batch, disk_state=True)
    return windows()


def report_windowed_words(lines: DataFrame, folder: str) -> DataFrame:
    """Word counts per 10-second window sliding by 5 seconds of a stream of lines (``value``, ``timestamp``), printed and ordered by window."""
    return by_window(windowed_running_counts(W.explode_words(lines, keep=["timestamp"]), folder, "timestamp", console=True), "word")


def windowed_word_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Socket word counts per 10-second window sliding by 5 seconds, ordered by window."""
    return report_windowed_words(_socket_stream(spark, data_dir), run_folder(spark, "windowed_word_report"))


def word_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per socket word: first arrival and occurrences so far, kept as a running aggregate."""
    words = W.explode_words(_socket_stream(spark, data_dir), keep=["timestamp"])
    agg = words.groupBy("word").agg(F.min("timestamp").alias("first_seen"), F.count(F.lit(1)).alias("n"))
    return running_table(agg, run_folder(spark, "word_first_seen"), ["word"], first_seen=F.min, n=F.max)


def topic_windowed_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat word counts per 10-second window sliding by 5 seconds over record time."""
    records = _records_stream(spark, data_dir, "sentence_records")
    lines = W.record_lines(records, keep=[F.col("timestamp").alias("record_time")])
    folder = run_folder(spark, "topic_windowed_word_counts")
    return windowed_running_counts(W.explode_words(lines, keep=["record_time"]), folder, "record_time")


def distinct_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct words per chat topic from a HyperLogLog++ sketch kept in stream state."""
    lines = W.record_lines(_records_stream(spark, data_dir, "sentence_records"), keep=["topic"])
    est = W.approx_distinct_words(W.explode_words(lines, keep=["topic"]), ["topic"])
    return _complete_snapshot(est, run_folder(spark, "distinct_words_approx"), console=False).read_latest(spark)


def heavy_hitter_words_approx(
    spark: SparkSession, data_dir: str, share: float = 0.01, capacity: int = 2000
) -> DataFrame:
    """Words above ``share`` of all chat word occurrences, from a Misra-Gries summary.

    Each micro-batch's exact counts (a distributed aggregate) are merged into
    a summary of at most ``capacity`` words, so the state stays bounded
    however many distinct words the stream carries. Estimates are within
    N / (capacity + 1) of the true counts.
    """
    words = W.explode_words(W.record_lines(_records_stream(spark, data_dir, "sentence_records")))
    folder = run_folder(spark, "heavy_hitter_words_approx")
    summary = VersionedTable(f"{folder}/summary", T.StructType(
        [T.StructField("word", T.StringType()), T.StructField("n", T.LongType())]))
    totals = VersionedTable(f"{folder}/total", T.StructType([T.StructField("n", T.LongType())]))

    def on_batch(df: DataFrame, batch_id: int) -> None:
        counts = W.word_counts(df).persist()
        summary.apply(counts, batch_id, lambda prev, batch: misra_gries_merge(prev, batch, capacity))
        totals.apply(counts.agg(F.sum("n").alias("n")), batch_id,
                     lambda prev, batch: prev.unionByName(batch).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")))
        counts.unpersist()

    _run(words, f"{folder}/checkpoint", "append", on_batch)
    total = totals.read(spark).first()
    return heavy_hitters(summary.read(spark), (total["n"] or 0) if total else 0, share, capacity)


def trending_words(spark: SparkSession, data_dir: str, seconds: int = 600, folder: str | None = None) -> DataFrame:
    """The 20 chat words that gained most in each 10-minute window over the window before.

    The stream stores each batch's counts and resumes from ``folder``; the
    ranking reads the sums.
    """
    lines = W.record_lines(_records_stream(spark, data_dir, "sentence_records"), keep=[floor_time("timestamp", seconds).alias("window_start")])
    folder = folder or run_folder(spark, "trending_words")
    table = BatchTable(f"{folder}/counts", T.StructType([
        T.StructField("window_start", T.TimestampType()), T.StructField("word", T.StringType()), T.StructField("n", T.LongType())]),
        one_row_per_key(["window_start", "word"], n=F.sum))

    def on_batch(df: DataFrame, batch_id: int) -> None:
        table.write(W.word_counts(df, by=["window_start"]), batch_id)

    _run(W.explode_words(lines, keep=["window_start"]), f"{folder}/checkpoint", "append", on_batch)
    return rising_words(table.read_all(spark), seconds)


# Events ------------------------------------------------------------------------------------------


def event_rate_alerts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Minutes in which an event name arrived far more or less often than in the hour before.

    Each record counts once. The stream stores each batch's counts per name and
    minute and resumes from ``folder``.
    """
    folder = folder or run_folder(spark, "event_rate_alerts")
    table = BatchTable(f"{folder}/minutes", T.StructType([
        T.StructField("event_name", T.StringType()), T.StructField("minute", T.LongType()), T.StructField("n", T.LongType())]),
        one_row_per_key(["event_name", "minute"], n=F.sum))
    events = E.decode_events(_records_stream(spark, data_dir))

    def on_new(df: DataFrame, batch_id: int) -> None:
        minute = bucket_index("record_time", 60).alias("minute")
        table.write(df.groupBy("event_name", minute).agg(F.count(F.lit(1)).alias("n")), batch_id)

    once_per_record(events.select(*E.RECORD_KEY, "event_name", "record_time"), folder, on_new)
    return rate_alerts(table.read_all(spark))


def recover_rejected_events(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Events that were rejected only for how they are spelled, repaired and added to the clean events.

    The table of clean events under ``folder`` holds sound and repaired ones,
    each record once, also after a restart. Returns the repaired ones.
    """
    folder = folder or run_folder(spark, "recover_rejected_events")
    text = F.when(F.is_valid_utf8(F.col("value").cast("string")), F.col("value").cast("string"))
    read = _records_stream(spark, data_dir).select(
        *E.RECORD_KEY, F.col("timestamp").alias("record_time"), F.inline(F.array(lenient_fields(text))))
    usable = F.col("event_name").isNotNull() & F.col("event_time").isNotNull() & F.col("event_value").isNotNull()
    columns = [*E.RECORD_KEY, "event_name", "event_value", "event_time", "record_time"]
    clean = append_new_records(read.where(usable).select(*columns, "repaired"), folder)
    return clean.read_all(spark).where("repaired").select(*columns)



def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of records per event name (complete mode, printed each trigger)."""
    counts = E.event_counts(E.decode_events(_records_stream(spark, data_dir)))
    return _complete_snapshot(counts, run_folder(spark, "event_type_counts")).read_latest(spark)


def restart_event_counts(spark: SparkSession, data_dir: str, restarts: int = 2) -> DataFrame:
    """Running count per event name, stopped and restarted from its checkpoint."""
    folder = run_folder(spark, "restart_event_counts")
    for _ in range(restarts + 1):
        result = resume_event_counts(_records_stream(spark, data_dir), folder)
    return result


def report_events(records: DataFrame, folder: str, names: tuple[str, ...] = ("A", "B")) -> DataFrame:
    """Decode a stream of broker records; write and print the events of each name, and the running counts.

    One pass over each micro-batch feeds every output, and each trigger prints
    its own events. Resumes from ``folder``. Returns the decoded rows.
    """
    spark = records.sparkSession
    events = E.decode_events(records)
    decoded = BatchTable(f"{folder}/events", events.schema)
    per_name = {name: BatchTable(f"{folder}/events_{name}") for name in names}
    counts = VersionedTable(f"{folder}/counts", T.StructType(
        [T.StructField("event_name", T.StringType()), T.StructField("n", T.LongType())]))

    def on_batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        decoded.write(df, batch_id)
        for name, table in per_name.items():
            picked = E.select_events(df, name)
            table.write(picked, batch_id)
            show_batch(picked, batch_id, label=f"events {name}")
        counts.apply(E.event_counts(df), batch_id, add_counts(["event_name"]))
        show_batch(counts.read(spark), batch_id, label="counts per event name")
        df.unpersist()

    _run(events, f"{folder}/checkpoint", "append", on_batch)
    return decoded.read_all(spark)


def event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded events with lag; A and B written to their own outputs; running counts per name."""
    return report_events(_records_stream(spark, data_dir), run_folder(spark, "event_report"))


def split_events_by_name(spark: SparkSession, data_dir: str, names: tuple[str, ...] = ("A", "B"), folder: str | None = None) -> DataFrame:
    """Events of the given names written in one pass to one folder per name.

    Spark's file sink partitioned by ``event_name`` gives ``event_name=A``
    and ``event_name=B`` folders; its commit log keeps a restarted query
    from writing a batch twice. Returns what the folders hold.
    """
    events = E.decode_events(_records_stream(spark, data_dir)).where(F.col("event_name").isin(*names))
    folder = folder or run_folder(spark, "split_events_by_name")
    out = f"{folder}/by_name"
    run_until_done(start(events, f"{folder}/checkpoint", "append", fmt="parquet", path=out,
                         partition_by=["event_name"], available_now=True))
    stored = spark.read.schema(events.schema).parquet(out)
    return stored.select(*E.EVENT_COLUMNS)


def event_counts_per_arrival_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per event name in each one-second arrival batch, printed every second."""
    events = E.decode_events(_records_stream(spark, data_dir))
    keyed = events.select(floor_time("record_time", 1).alias("second"), "event_name")
    folder = run_folder(spark, "event_counts_per_arrival_second")
    return per_batch_counts(keyed, folder, ["second", "event_name"], "event counts")


def once_per_record(stream: DataFrame, folder: str, on_new: Callable[[DataFrame, int], None]) -> None:
    """Call ``on_new`` with each batch's records that no earlier batch held, by (topic, partition, offset).

    What was seen is kept under ``folder`` as intervals of offsets, so it grows
    with the gaps in them and not with the records. A batch reads the intervals
    between its own lowest and highest offset of each topic. Nothing expires, so
    topics may progress at any speed. A retried batch gets the same records again.
    """
    seen = BatchTable(f"{folder}/seen", R.INTERVALS, R.joined_intervals)

    def on_batch(df: DataFrame, batch_id: int) -> None:
        before = R.intervals_near(seen.read_all(df.sparkSession, before=batch_id), df)
        fresh = R.unseen_records(df, before).persist()
        on_new(fresh, batch_id)
        seen.write(R.offset_intervals(fresh), batch_id)
        fresh.unpersist()

    _run(stream, f"{folder}/checkpoint", "append", on_batch)


def late_share_per_minute(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Per minute of arrival: events with a lag, late events and their share, as a stream."""
    folder = folder or run_folder(spark, "late_share_per_minute")
    minutes = BatchTable(f"{folder}/minutes", "minute timestamp, events long, late long",
                         one_row_per_key(["minute"], events=F.sum, late=F.sum))
    once_per_record(E.decode_events(_records_stream(spark, data_dir)), folder,
                    lambda df, batch_id: minutes.write(L.late_share_per_minute(df).drop("late_share"), batch_id))
    return minutes.read_all(spark).withColumn("late_share", F.col("late") / F.col("events"))


def latest_event_per_name(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """A table keeping, per event name, the event with the highest serial received so far.

    Each batch's best event per name is merged into the stored table; a row
    is replaced only by a higher serial, and copies of the same serial keep
    their earliest times.
    """
    valid = E.valid_events(E.decode_events(_records_stream(spark, data_dir)))
    folder = folder or run_folder(spark, "latest_event_per_name")
    schema = T.StructType([
        T.StructField("event_name", T.StringType()), T.StructField("serial", T.LongType()),
        T.StructField("event_time", T.TimestampType()), T.StructField("record_time", T.TimestampType())])
    table = VersionedTable(f"{folder}/latest", schema)

    def combine(prev: DataFrame, batch: DataFrame) -> DataFrame:
        return E.latest_per_name(prev.unionByName(batch))

    def on_batch(df: DataFrame, batch_id: int) -> None:
        table.apply(E.latest_per_name(df), batch_id, combine)

    _run(valid, f"{folder}/checkpoint", "append", on_batch)
    return table.read(spark)


def append_new_records(stream: DataFrame, folder: str) -> BatchTable:
    """Add each batch's records whose (topic, partition, offset) the table does not hold yet."""
    table = BatchTable(f"{folder}/table", stream.schema)
    once_per_record(stream, folder, table.write)
    return table


def ingest_event_records(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Raw event records landed once per (topic, partition, offset) with key and value as text."""
    records = R.decode_envelope(_records_stream(spark, data_dir))
    table = append_new_records(records, folder or run_folder(spark, "ingest_event_records"))
    return table.read_all(spark)


def ingest_sentence_records(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Raw chat records landed once per (topic, partition, offset) with key and line as text."""
    records = R.decode_envelope(_records_stream(spark, data_dir, "sentence_records"), "line", with_type=False)
    table = append_new_records(records, folder or run_folder(spark, "ingest_sentence_records"))
    return table.read_all(spark)


def archive_events(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Valid events archived once per record into folders by event date and name.

    The name is kept as a column too, since a folder cannot tell an empty name
    from none. Rows are gathered by folder first, so that files follow the size
    of the data and not the number of tasks.
    """
    folder = folder or run_folder(spark, "archive_events")
    rows = archive_rows(E.valid_events(E.decode_events(_records_stream(spark, data_dir))))
    archive = BatchTable(f"{folder}/archive", rows.schema, folders={"date": "event_date", "name": "event_name"})
    once_per_record(rows, folder, archive.write)
    return archive.read_all(spark).select(*rows.columns)


def quarantine_bad_events(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Valid events to a clean table; every other record, with its defect, to a quarantine table.

    Returns the quarantine.
    """
    folder = folder or run_folder(spark, "quarantine_bad_events")
    records = R.with_status(_records_stream(spark, data_dir))
    rejected = [*E.RECORD_KEY, "status", "payload"]
    clean = BatchTable(f"{folder}/clean")
    quarantine = BatchTable(f"{folder}/quarantine", records.select(*rejected).schema)

    def on_new(df: DataFrame, batch_id: int) -> None:
        clean.write(E.valid_events(df.where(F.col("status") == "ok").select(*E.EVENT_COLUMNS)), batch_id)
        quarantine.write(df.where(F.col("status") != "ok").select(*rejected), batch_id)

    once_per_record(records, folder, on_new)
    return quarantine.read_all(spark)


# Records -----------------------------------------------------------------------------------------

RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp", "timestampType", "key", "value"]


def _copy_stream(stream: DataFrame, folder: str) -> DataFrame:
    out = f"{folder}/records"
    run_until_done(start(stream, f"{folder}/checkpoint", "append", fmt="parquet", path=out, available_now=True))
    return stream.sparkSession.read.schema(stream.schema).parquet(out)


def subscribe_topic_pattern(spark: SparkSession, data_dir: str, pattern: str = "plant\\.events\\.(eu|replay)") -> DataFrame:
    """Every record of the topics whose whole name matches ``pattern``, read as a stream."""
    stream = _records_stream(spark, data_dir, pattern=pattern).select(*RECORD_COLUMNS)
    return _copy_stream(stream, run_folder(spark, "subscribe_topic_pattern"))


def read_assigned_partitions(spark: SparkSession, data_dir: str, assign: dict | None = None) -> DataFrame:
    """Every record of explicitly assigned topic partitions, read as a stream."""
    assign = assign or {"plant.events": [0, 1], "plant.events.eu": [2]}
    stream = _records_stream(spark, data_dir, assign=assign).select(*RECORD_COLUMNS)
    return _copy_stream(stream, run_folder(spark, "read_assigned_partitions"))


def publish_events_keyed(spark: SparkSession, data_dir: str, topic: str = "plant.events.export") -> DataFrame:
    """Typed events published as keyed records (key = event type, value = wire JSON).

    Runs as a checkpointed stream into a record archive that places each key
    in one partition; with a live broker, ``brook.streaming.sinks.to_kafka``
    takes the same frame. Returns topic, key and value as text.
    """
    events = stream_table(spark, data_dir, "events")
    rows = events.select(F.col("event_type").alias("key"), encode_payload("event_type", "ts", "event_id").alias("value"))
    folder = run_folder(spark, "publish_events_keyed")
    out = f"{folder}/archive"
    run_until_done(to_record_archive(rows, out, topic, f"{folder}/checkpoint", key="key", value="value", available_now=True))
    stored = archived_records(spark, out)
    return stored.select("topic", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
