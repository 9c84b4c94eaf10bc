"""Streaming jobs, run to the end of their input, against their reference SQL."""

from __future__ import annotations

import contextlib
import io

import pytest

from brook.plans import stream_jobs

STREAM_JOBS = {
    "running_word_report": stream_jobs.running_word_report,
    "topic_word_report": stream_jobs.topic_word_report,
    "restart_running_word_counts": stream_jobs.restart_running_word_counts,
    "word_count_table_merge": stream_jobs.word_count_table_merge,
    "micro_batch_word_report": stream_jobs.micro_batch_word_report,
    "windowed_word_report": stream_jobs.windowed_word_report,
    "word_first_seen": stream_jobs.word_first_seen,
    "topic_windowed_word_counts": stream_jobs.topic_windowed_word_counts,
    "event_type_counts": stream_jobs.event_type_counts,
    "restart_event_counts": stream_jobs.restart_event_counts,
    "event_report": stream_jobs.event_report,
    "split_events_by_name": stream_jobs.split_events_by_name,
    "event_counts_per_arrival_second": stream_jobs.event_counts_per_arrival_second,
    "late_share_per_minute": stream_jobs.late_share_per_minute,
    "latest_event_per_name": stream_jobs.latest_event_per_name,
    "ingest_event_records": stream_jobs.ingest_event_records,
    "ingest_sentence_records": stream_jobs.ingest_sentence_records,
    "archive_events": stream_jobs.archive_events,
    "quarantine_bad_events": stream_jobs.quarantine_bad_events,
    "subscribe_topic_pattern": stream_jobs.subscribe_topic_pattern,
    "read_assigned_partitions": stream_jobs.read_assigned_partitions,
    "word_report_history": stream_jobs.word_report_history,
    "trending_words": stream_jobs.trending_words,
    "event_rate_alerts": stream_jobs.event_rate_alerts,
    "publish_events_keyed": stream_jobs.publish_events_keyed,
}


def _run(job, spark, data_dir):
    with contextlib.redirect_stdout(io.StringIO()):
        return job(spark, data_dir)


def test_windowed_word_report_is_ordered_by_window(spark, sf001):
    rows = _run(stream_jobs.windowed_word_report, spark, sf001).collect()
    keys = [(r["window_start"], r["word"]) for r in rows]
    assert keys == sorted(keys)


def test_published_keys_stay_in_one_partition(spark, sf001):
    from brook.sources.broker import archived_records
    from brook.streaming.sinks import to_record_archive
    from brook.functions.events import encode_payload
    from brook.sources.tables import read_table
    from pyspark.sql import functions as F
    import tempfile

    out = tempfile.mkdtemp(prefix="brook-archive-")
    events = read_table(spark, sf001, "events")
    rows = events.select(F.col("event_type").alias("key"), encode_payload("event_type", "ts", "event_id").alias("value"))
    to_record_archive(rows, f"{out}/a", "plant.events.export", key="key")
    per_key = archived_records(spark, f"{out}/a").groupBy("key").agg(F.countDistinct("partition").alias("p"))
    assert per_key.where("p > 1").count() == 0


def test_per_batch_counts_sum_to_the_running_count(spark, sf001):
    from pyspark.sql import functions as F

    per_batch = _run(stream_jobs.micro_batch_word_report, spark, sf001)
    summed = {r["word"]: r["n"] for r in per_batch.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    running = {r["word"]: r["n"] for r in _run(stream_jobs.running_word_report, spark, sf001).collect()}
    assert summed == running
