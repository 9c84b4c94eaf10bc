"""Streaming behaviour over several micro-batches: restarts, retries and late events."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

from pyspark.sql import functions as F
from pyspark.sql import types as T

from brook.operators import events as E
from brook.operators import words as W
from brook.plans.watermark_jobs import watermark_drop_audit, windowed_event_counts_stream, windowed_event_report, without_fast_clocks
from brook.sources.broker import ENVELOPE, archived_records
from brook.streaming.run import run_until_done, start
from brook.streaming.tables import BatchTable, VersionedTable, add_counts

BASE = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _write_records(spark, folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(spark.createDataFrame(rows, ENVELOPE).toArrow(), f"{folder}/{name}.parquet")


def _line_record(i, text, at):
    return (None, text.encode(), "chat.lines", 0, i, at, 0)


def test_running_counts_resume_after_restarts(spark, scratch_dir):
    source, out = f"{scratch_dir}/source", f"{scratch_dir}/out"
    parts = [["a b", "b"], ["c a", ""], ["a"]]
    table = BatchTable(f"{out}/result")
    offset = 0
    for k, lines in enumerate(parts):
        rows = [_line_record(offset + i, t, BASE) for i, t in enumerate(lines)]
        offset += len(lines)
        _write_records(spark, source, f"part-{k}", rows)
        stream = archived_records(spark, source, stream=True)
        counts = W.word_counts(W.explode_words(W.record_lines(stream)))
        query = start(counts, f"{out}/checkpoint", "complete", foreach_batch=table.snapshot_writer(), available_now=True)
        run_until_done(query)
        # Every restart reads only the new file.
        assert sum(p["numInputRows"] for p in query.recentProgress) == len(lines)
    got = {r["word"]: r["n"] for r in table.read_latest(spark).collect()}
    assert got == {"a": 3, "b": 2, "c": 1, "": 1}


def test_versioned_merge_ignores_a_retried_batch(spark, scratch_dir):
    schema = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])
    table = VersionedTable(f"{scratch_dir}/counts", schema)
    first = spark.createDataFrame([("a", 1), ("b", 2)], schema)
    second = spark.createDataFrame([("a", 5)], schema)
    table.apply(first, 0, add_counts(["word"]))
    table.apply(second, 1, add_counts(["word"]))
    table.apply(second, 1, add_counts(["word"]))  # the same batch again, as after a lost executor
    assert {r["word"]: r["n"] for r in table.read(spark).collect()} == {"a": 6, "b": 2}


def _event(i, name, seconds, arrival_second):
    payload = f'{{"EventName": "{name}", "EventTime": "{(BASE + timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S.%f")}", "Value": "{i}"}}'
    return (name.encode(), payload.encode(), "plant.events", 0, i, BASE + timedelta(seconds=arrival_second), 0)


# Four micro-batches; batch 2 is a spacer so that the watermark set by batch 1 is in force for batch 3.
LATE_BATCHES = [
    [("A", 10.0), ("A", 10.5), ("B", 11.0)],
    [("A", 30.0)],
    [("B", 31.0)],
    [("A", 10.2), ("A", 27.0)],
]
EXPECTED_UPDATE = {
    ("A", 9): 2, ("A", 10): 2, ("B", 10): 1, ("B", 11): 1,
    ("A", 26): 1, ("A", 27): 1, ("A", 29): 1, ("A", 30): 1, ("B", 30): 1, ("B", 31): 1,
}
EXPECTED_APPEND = {("A", 9): 2, ("A", 10): 2, ("B", 10): 1, ("B", 11): 1}


def _late_rows():
    rows, i = [], 0
    for b, batch in enumerate(LATE_BATCHES):
        for name, sec in batch:
            rows.append((b, _event(i, name, sec, 100 + b)))
            i += 1
    return rows


def _window_key(r):
    return (r["event_name"], int((r["window_start"] - BASE.replace(tzinfo=None)).total_seconds())
            if r["window_start"].tzinfo is None else int((r["window_start"] - BASE).total_seconds()))


def _run_late_stream(spark, scratch_dir, mode):
    source = f"{scratch_dir}/late-{mode}"
    for b, _ in enumerate(LATE_BATCHES):
        _write_records(spark, source, f"batch-{b}", [r for bb, r in _late_rows() if bb == b])
    stream = archived_records(spark, source, stream=True, max_files_per_trigger=1)
    counts = windowed_event_counts_stream(E.decode_events(stream))
    emitted = BatchTable(f"{scratch_dir}/emitted-{mode}")
    query = start(counts, f"{scratch_dir}/checkpoint-{mode}", mode, foreach_batch=lambda df, i: emitted.write(df, i),
                  available_now=True)
    run_until_done(query)
    latest = {}
    for batch_id in emitted.ids(spark):
        for r in spark.read.parquet(emitted.folder(batch_id)).collect():
            latest[_window_key(r)] = r["n"]
    return latest


def test_watermark_drops_late_events_in_update_mode(spark, scratch_dir):
    assert _run_late_stream(spark, scratch_dir, "update") == EXPECTED_UPDATE


def test_append_mode_emits_only_closed_windows(spark, scratch_dir):
    assert _run_late_stream(spark, scratch_dir, "append") == EXPECTED_APPEND


def test_guard_sets_aside_events_of_fast_clocks(spark):
    rows = [("A", 10, 11), ("A", 12, 11), ("B", 3610, 11)]
    events = spark.createDataFrame(rows, "event_name string, e long, r long").select(
        "event_name", F.timestamp_seconds("e").alias("event_time"), F.timestamp_seconds("r").alias("record_time"))
    assert without_fast_clocks(events).count() == 1
    assert without_fast_clocks(events, 2_000_000).count() == 2


def test_guarded_jobs_count_events_of_ordinary_skew(spark, scratch_dir):
    # Made-up events, stamped on time, a second ahead and an hour ahead.
    rows = [(b'{"EventName": "A", "EventTime": "2026-03-02 %s"}' % t, "t", 0, i, 1772438400) for i, t in enumerate((b"08:00:00", b"08:00:01", b"09:00:00"))]
    records = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, s long")
    records = records.withColumn("timestamp", F.timestamp_seconds("s")).drop("s")
    records.write.parquet(f"{scratch_dir}/in")
    stream = spark.readStream.schema(records.schema).parquet(f"{scratch_dir}/in")
    audit = watermark_drop_audit(stream, records, f"{scratch_dir}/audit", guarded=True).first()
    assert (audit["events"], audit["rejected"]) == (2, 0)
    assert sum(r["n"] for r in windowed_event_report(stream, f"{scratch_dir}/report", guarded=True).collect()) == 4


def _write_record_file(spark, folder, name, topic, offsets, start_second, modified):
    """One Parquet file of made-up broker records with a given file time."""
    import glob
    import os
    import shutil

    payload = F.concat(F.lit('{"EventName":"A","EventTime":"2026-03-02 08:00:00.5","Value":"'), F.col("id").cast("string"), F.lit('"}'))
    spark.createDataFrame([(o,) for o in offsets], "id long").select(
        F.lit(None).cast("binary").alias("key"), payload.cast("binary").alias("value"), F.lit(topic).alias("topic"),
        F.lit(0).alias("partition"), F.col("id").alias("offset"), F.timestamp_seconds(F.lit(start_second) + F.col("id")).alias("timestamp"),
        F.lit(0).alias("timestampType")).coalesce(1).write.parquet(f"{folder}/raw-{name}")
    os.makedirs(f"{folder}/in", exist_ok=True)
    target = f"{folder}/in/event_records-{name}.parquet"
    shutil.copy(glob.glob(f"{folder}/raw-{name}/part-*")[0], target)
    os.utime(target, (modified, modified))


def test_topics_hours_apart_keep_every_record_once_across_restarts(spark, scratch_dir):
    from brook.plans.stream_jobs import once_per_record
    from brook.operators import events as E
    from brook.sources.broker import archived_records
    from brook.streaming.tables import BatchTable

    def run():
        records = archived_records(spark, f"{scratch_dir}/in", stream=True, max_files_per_trigger=1)
        table = BatchTable(f"{scratch_dir}/state/new")
        once_per_record(E.decode_events(records), f"{scratch_dir}/state", table.write)
        return sorted((r["topic"], r["offset"]) for r in table.read_all(spark).collect())

    now = 1_800_000_000
    _write_record_file(spark, scratch_dir, "a", "t.new", range(0, 40), 1_000_000, now)
    _write_record_file(spark, scratch_dir, "b", "t.old", range(0, 40), 900_000, now + 1)
    assert run() == sorted((t, o) for t in ("t.new", "t.old") for o in range(40))
    # After a restart: a file dated a month back, with repeats of both an old and a new offset.
    _write_record_file(spark, scratch_dir, "c", "t.old", range(30, 60), 900_000, now - 30 * 86_400)
    assert run() == sorted([("t.new", o) for o in range(40)] + [("t.old", o) for o in range(60)])


def test_old_files_and_odd_names_are_read(spark, scratch_dir):
    import os

    from brook.plans.landing_jobs import ingest_landed_lines, read_landed_lines

    def land(name, text, modified):
        os.makedirs(f"{scratch_dir}/land", exist_ok=True)
        with open(f"{scratch_dir}/land/{name}", "w") as file:
            file.write(text)
        os.utime(f"{scratch_dir}/land/{name}", (modified, modified))

    def run():
        ingest_landed_lines(spark, f"{scratch_dir}/land", f"{scratch_dir}/table", f"{scratch_dir}/cp")
        return sorted((os.path.basename(r["path"]), r["value"]) for r in read_landed_lines(spark, f"{scratch_dir}/table").collect())

    land("new.txt", "one", 1_800_000_000)
    assert run() == [("new.txt", "one")]
    land("a b+c%.txt", "two", 1_800_000_000 - 30 * 86_400)
    assert run() == [("a b+c%.txt", "two"), ("new.txt", "one")]


def test_superseded_versions_and_snapshots_are_removed(spark, scratch_dir):
    schema = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])
    table = VersionedTable(f"{scratch_dir}/merged", schema)
    batch = spark.createDataFrame([("a", 1)], schema)
    for i in range(4):
        table.apply(batch, i, add_counts(["word"]))
    assert sorted(int(p.name[2:]) for p in __import__("pathlib").Path(f"{scratch_dir}/merged").iterdir()) == [2, 3]
    assert table.read(spark).first()["n"] == 4
    snapshots = BatchTable(f"{scratch_dir}/snap")
    write = snapshots.snapshot_writer()
    for i in range(3):
        write(batch, i)
    assert snapshots.ids(spark) == [2]
