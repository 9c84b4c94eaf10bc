"""Small public helpers: payload decoding, struct flattening, lag, console streams, per-batch counts."""

from __future__ import annotations

import contextlib
import io
import os
from datetime import datetime, timezone

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from brook.functions.events import parse_payload
from brook.operators.events import decode_payload, flatten_struct, with_lag
from brook.plans.stream_jobs import word_counts_per_batch
from brook.sources.broker import ENVELOPE, archived_records
from brook.operators.words import record_lines
from brook.streaming.run import run_until_done
from brook.streaming.sinks import to_console

AT = datetime(2024, 1, 1, 0, 0, 1, tzinfo=timezone.utc)


def _records(spark, values):
    return spark.createDataFrame([(None, v, "t", 0, i, AT, 0) for i, v in enumerate(values)], ENVELOPE)


def test_decode_payload_and_flatten(spark):
    # Made-up payloads, one of them not valid UTF-8.
    records = _records(spark, [b'{"EventName": "A", "EventTime": "2024-01-01 00:00:00.9", "Value": "1"}', b"\xff{", None])
    decoded = decode_payload(records, record_time=True)
    assert decoded.columns == ["value", "record_time"]
    values = [r["value"] for r in decoded.collect()]
    assert values[1] == "�{" and values[2] is None
    flat = flatten_struct(decoded.withColumn("payload", parse_payload("value")), "payload")
    assert flat.columns == ["value", "record_time", "EventName", "EventTime", "Value"]
    with_time = flat.withColumn("event_time", F.to_timestamp("EventTime"))
    lags = [r["lag_us"] for r in with_lag(with_time).collect()]
    assert lags[0] is not None and lags[2] is None


def _write(spark, folder, name, values):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(_records(spark, values).toArrow(), f"{folder}/{name}.parquet")


def test_console_stream_runs(spark, scratch_dir):
    _write(spark, f"{scratch_dir}/in", "part-0", [b"a b", b"b"])
    stream = record_lines(archived_records(spark, f"{scratch_dir}/in", stream=True))
    query = to_console(stream, f"{scratch_dir}/cp", available_now=True)
    run_until_done(query)
    assert sum(p["numInputRows"] for p in query.recentProgress) == 2


def test_word_counts_per_batch_keep_batches_apart(spark, scratch_dir):
    _write(spark, f"{scratch_dir}/in", "part-0", [b"a b", b"a"])
    _write(spark, f"{scratch_dir}/in", "part-1", [b"a"])
    lines = record_lines(archived_records(spark, f"{scratch_dir}/in", stream=True, max_files_per_trigger=1))
    with contextlib.redirect_stdout(io.StringIO()):
        out = word_counts_per_batch(lines, f"{scratch_dir}/out")
    rows = sorted((r["batch_id"], r["word"], r["n"]) for r in out.collect())
    assert rows == [(0, "a", 2), (0, "b", 1), (1, "a", 1)]
