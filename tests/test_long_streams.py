"""What keeps streams running for weeks: folded batches, offset intervals, state on disk, bounded steps. All rows are made up."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from brook.operators import joins
from brook.operators import words as W
from brook.operators.windows import windowed_counts
from brook.plans import landing_jobs, stream_jobs
from brook.sources.text import text_stream
from brook.streaming import tables
from brook.streaming.run import run_until_done, session_settings, start
from brook.streaming.tables import BatchTable, one_row_per_key


def land(folder: str, name: str, text: str, modified: int = 1_800_000_000) -> None:
    os.makedirs(folder, exist_ok=True)
    Path(folder, name).write_bytes(text.encode())
    os.utime(f"{folder}/{name}", (modified, modified))


def test_many_small_batches_are_read_from_few_folders(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(tables, "FOLD_FOLDERS", 4)
    rows = BatchTable(f"{scratch_dir}/rows")
    sums = BatchTable(f"{scratch_dir}/sums", merge=one_row_per_key(["word"], n=F.sum))
    for batch in range(70):
        words = spark.createDataFrame([("every", 1), (f"w{batch}", 1)], "word string, n long").coalesce(1)
        rows.write(words, batch)
        sums.write(words, batch)
        if batch % 17 == 0:  # the same batch again, as after a lost executor
            rows.write(words, batch)
            sums.write(words, batch)
    # 70 batches are one folder of 64, one of 4 and single ones.
    assert len(rows.ranges(spark)) <= 9 and len(sums.ranges(spark)) <= 9
    for table in (rows, BatchTable(rows.base)):  # also as a restarted job finds it
        assert table.read_all(spark).count() == 140
    want = {"every": 70} | {f"w{i}": 1 for i in range(70)}
    assert {r["word"]: r["n"] for r in BatchTable(sums.base, merge=sums.merge).read_all(spark).collect()} == want
    assert rows.read_latest(spark).count() == 2
    # What was folded is gone, but for the folders of the last fold.
    assert len(os.listdir(rows.base)) <= len(rows.ranges(spark)) + 8


def test_batches_in_partition_folders_stay_there_when_folded(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(tables, "FOLD_FOLDERS", 2)
    rows = spark.createDataFrame([("007", 1), ("a b", 2), (None, 3)], "name string, n long")
    table = BatchTable(f"{scratch_dir}/t", rows.schema, folders={"kind": "name"})
    for batch in range(5):
        table.write(rows, batch)
    assert len(table.ranges(spark)) < 5
    assert sorted(map(tuple, table.read_all(spark).collect()), key=str) == sorted([("007", 1), ("a b", 2), (None, 3)] * 5, key=str)
    assert any(p.name == "kind=007" for p in Path(table.base).glob("batch=0-*/*"))


def test_seen_records_take_a_row_for_each_gap(spark, scratch_dir):
    source = f"{scratch_dir}/in"
    # Two topics at very different offsets, 20,000 records each, one offset missing in one of them.
    far = spark.range(20_000).select(F.lit("far").alias("topic"), F.lit(0).alias("partition"), (F.col("id") + 10**12).alias("offset"))
    near = spark.range(20_001).where("id <> 500").select(F.lit("near").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"))
    both = far.unionByName(near)
    table = BatchTable(f"{scratch_dir}/kept")
    for _ in range(2):  # all of it comes twice
        both.coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(both.schema).option("maxFilesPerTrigger", 1).parquet(source)
        stream_jobs.once_per_record(stream, f"{scratch_dir}/state", table.write)
    assert table.read_all(spark).count() == 40_000
    assert BatchTable(f"{scratch_dir}/state/seen").read_all(spark).count() == 3


def test_running_counts_restart_from_state_on_disk(spark, scratch_dir):
    folder = f"{scratch_dir}/lines"
    for step, text in enumerate(["a b\nb", "c a", "a"]):
        land(folder, f"{step}.txt", text, 1_800_000_000 + step)
        stream = text_stream(spark, folder).withColumn("value", F.col("value").cast("binary"))
        counts = stream_jobs.resume_word_counts(stream, f"{scratch_dir}/job")
    assert {r["word"]: r["n"] for r in counts.collect()} == {"a": 3, "b": 2, "c": 1}
    state = [p.name for p in Path(f"{scratch_dir}/job/checkpoint/state").rglob("*.changelog")]
    assert state, "changes of a RocksDB store are logged in the checkpoint"
    # A restart wrote only the words it counted.
    assert BatchTable(f"{scratch_dir}/job/result").read_latest(spark).count() == 1


def test_a_backlog_is_read_in_steps_of_bounded_size(spark, scratch_dir):
    folder = f"{scratch_dir}/lines"
    for i in range(6):
        land(folder, f"{i}.txt", f"word{i} every\n" * 10, 1_800_000_000 + i)

    def counts(limit):
        out = BatchTable(f"{scratch_dir}/out-{limit}", merge=one_row_per_key(["word"], n=F.sum))
        words = W.explode_words(text_stream(spark, folder, max_bytes_per_trigger=limit))
        query = start(words, f"{scratch_dir}/cp-{limit}", foreach_batch=lambda df, i: out.write(W.word_counts(df), i), available_now=True)
        run_until_done(query)
        return len(out.ids(spark)), {r["word"]: r["n"] for r in out.read_all(spark).collect()}

    steps, in_steps = counts(300)
    once, at_once = counts(None)
    assert (steps, once) == (3, 1) and in_steps == at_once and at_once["every"] == 60


def test_several_tasks_number_the_lines_of_one_file(spark, scratch_dir):
    lines = [f"line {i}" + "x" * (i % 50) for i in range(3000)]
    land(f"{scratch_dir}/in", "large.txt", "\r\n".join(lines))
    land(f"{scratch_dir}/in", "small.txt", "one\n\ntwo\n", 1_800_000_001)
    land(f"{scratch_dir}/in", "empty.txt", "", 1_800_000_002)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        landing_jobs.ingest_landed_lines(spark, f"{scratch_dir}/in", f"{scratch_dir}/table", f"{scratch_dir}/cp")
    got = {(os.path.basename(r["path"]), r["line_no"]): r["value"] for r in landing_jobs.read_landed_lines(spark, f"{scratch_dir}/table").collect()}
    want = {("large.txt", i): line for i, line in enumerate(lines, 1)} | {("small.txt", i): line for i, line in enumerate(["one", "", "two"], 1)}
    assert got == want


def test_sliding_windows_from_slices_equal_expanded_rows(spark):
    times = spark.range(500).select(F.timestamp_millis(F.col("id") * 137 - 20_000).alias("t"), (F.col("id") % 3).alias("k")).unionByName(
        spark.createDataFrame([(None, 1)], "t timestamp, k long"))
    for size, slide in (("10 seconds", "5 seconds"), ("3 seconds", "1 second"), ("3 seconds", "2 seconds")):
        expanded = times.groupBy(F.window("t", size, slide).alias("w"), "k").count().select("w.start", "w.end", "k", "count")
        got = windowed_counts(times, "t", ["k"], size, slide)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expanded.collect()))


def test_stop_words_too_many_to_broadcast_are_still_removed(spark):
    words = spark.createDataFrame([(w,) for w in ["a", "é", "", "stop1", "stop2", None, "stop1"]] + [(f"kept{i}",) for i in range(2000)], "word string")
    stop = spark.createDataFrame([("stop1",), ("stop2",), ("é",), ("",)], "word string").unionByName(spark.range(3000).selectExpr("concat('s', id) word"))
    for limit in (10, 10_000):
        left = joins.without_matches(words, stop, "word", limit)
        assert sorted(r["word"] or "" for r in left.collect()) == sorted(["a", "", *[f"kept{i}" for i in range(2000)]])
    assert not joins.fits_broadcast(stop, 10_000, max_bytes=100) and joins.fits_broadcast(stop, 10_000)
