"""Streaming jobs over tables that are folders of files, as Spark itself writes them."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from brook.plans import stream_jobs
from brook.sources.broker import ENVELOPE

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def records(spark, topic: str, values: list[str]):
    rows = [(None, v.encode(), topic, 0, i, START + timedelta(seconds=i), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE)


@pytest.fixture
def tables(spark, scratch_dir) -> str:
    """A folder of tables, each in two files. The events and chat lines are made up for the test."""
    sent = [("A", 0), ("B", 1), ("A", 2), ("A", -10)]
    events = [f'{{"EventName": "{n}", "EventTime": "{START + timedelta(seconds=s):%Y-%m-%d %H:%M:%S}", "Value": "{i}"}}'
              for i, (n, s) in enumerate(sent)]
    records(spark, "plant.events", [*events, "no event"]).repartition(2).write.parquet(f"{scratch_dir}/event_records.parquet")
    records(spark, "chat.lines", ["red green", "red", "blue red"]).repartition(2).write.parquet(f"{scratch_dir}/sentence_records.parquet")
    lines = spark.createDataFrame([("red green", START), ("red", START)], "value string, timestamp timestamp")
    lines.repartition(2).write.parquet(f"{scratch_dir}/socket_lines.parquet")
    return scratch_dir


def test_distinct_words_of_a_folder(spark, tables):
    assert [tuple(r) for r in stream_jobs.distinct_words_approx(spark, tables).collect()] == [("chat.lines", 3)]


@pytest.fixture
def no_files_yet(spark, tables, scratch_dir) -> str:
    """The same tables as ``tables``, whose folders hold no file so far."""
    empty = Path(scratch_dir) / "empty"
    for name in ("event_records", "sentence_records"):
        (empty / f"{name}.parquet").mkdir(parents=True)
    return str(empty)


def test_event_report_of_a_folder(spark, tables, no_files_yet):
    rows = stream_jobs.event_report(spark, tables).collect()
    assert sorted((r["offset"], r["event_name"], r["lag_us"]) for r in rows if r["event_name"]) == [
        (0, "A", 0), (1, "B", 0), (2, "A", 0), (3, "A", 13_000_000)]
    assert len(rows) == 5
    assert stream_jobs.event_report(spark, no_files_yet).collect() == []


def test_event_type_counts_of_a_folder(spark, tables, no_files_yet):
    counts = {r["event_name"]: r["n"] for r in stream_jobs.event_type_counts(spark, tables).collect()}
    assert counts == {"A": 3, "B": 1, None: 1}
    assert stream_jobs.event_type_counts(spark, no_files_yet).collect() == []


def test_late_share_of_a_folder(spark, tables, no_files_yet):
    minutes = stream_jobs.late_share_per_minute(spark, tables).collect()
    assert [(r["events"], r["late"], r["late_share"]) for r in minutes] == [(4, 1, 0.25)]
    assert stream_jobs.late_share_per_minute(spark, no_files_yet).collect() == []


def test_quarantine_of_a_folder(spark, tables, no_files_yet):
    assert [(r["offset"], r["payload"]) for r in stream_jobs.quarantine_bad_events(spark, tables).collect()] == [(4, "no event")]
    assert stream_jobs.quarantine_bad_events(spark, no_files_yet).collect() == []


def test_running_word_report_of_a_folder(spark, tables):
    assert {r["word"]: r["n"] for r in stream_jobs.running_word_report(spark, tables).collect()} == {"red": 2, "green": 1}


def test_topic_word_report_of_a_folder(spark, tables, no_files_yet):
    counts = {r["word"]: r["n"] for r in stream_jobs.topic_word_report(spark, tables).collect()}
    assert counts == {"red": 3, "green": 1, "blue": 1}
    assert stream_jobs.topic_word_report(spark, no_files_yet).collect() == []
