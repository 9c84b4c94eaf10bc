"""Events that are misspelt but otherwise sound, and watermarks that differ by producer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from brook.functions.repair import lenient_fields
from brook.plans.watermark_jobs import windowed_counts_by_source

NAME, TIME = '"EventName": "A"', '"EventTime": "2026-03-02 08:00:01.5"'
# Made up for the test: payloads with damage that is forgiven, and with damage that is not.
FORGIVEN = [
    '{"eventname": "A", %s, "VALUE": 7}' % TIME,
    '[{%s, %s, "Value": "7"}]' % (NAME, TIME),
    '{%s, "EventTime": "2026-3-2T8:0:1.5Z", "Value": "7"}' % NAME,
    ' [ {"EVENTNAME": "A", "eventTime": "2026-03-02 08:00:1.500000", "Value": 7, "Note": {"Value": 1}} ] ',
]
SOUND = ['{%s, %s, "Value": "7"}' % (NAME, TIME), '{%s, "eventName": "B", %s, "Value": 7}' % (NAME, TIME)]
LOST = [
    '{"eventname": "A", "EVENTNAME": "A", %s, "Value": "7"}' % TIME,
    '{"EventName": null, "eventName": "A", %s, "Value": "7"}' % TIME,
    '{"eventName": true, %s, "Value": "7"}' % TIME,
    '[{%s, %s, "Value": "7"}, 1]' % (NAME, TIME),
    '[[{%s, %s, "Value": "7"}]]' % (NAME, TIME),
    '{%s, %s, "Value": "7"} x' % (NAME, TIME),
    '[{%s, %s, "value": "7"}] x' % (NAME, TIME),
    '{%s, %s, "value": 7.0}' % (NAME, TIME),
    '{%s, "EventTime": "2026-13-2 8:0:1", "Value": "7"}' % NAME,
    '{%s, "EventTime": "2026-3-2  8:0:1", "Value": "7"}' % NAME,
    "", "null", "[]", "[null]", "{", "heartbeat", None,
]


def test_only_spelling_is_forgiven(spark):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(FORGIVEN + SOUND + LOST)], "i int, t string")
    got = {r["i"]: r for r in rows.select("i", F.inline(F.array(lenient_fields(F.col("t"))))).collect()}
    usable = {i: r["repaired"] for i, r in got.items() if None not in (r["event_name"], r["event_time"], r["event_value"])}
    assert usable == {0: True, 1: True, 2: True, 3: True, 4: False, 5: False}
    assert {(got[i]["event_name"], got[i]["event_value"]) for i in usable} == {("A", "7")}
    assert len({got[i]["event_time"] for i in usable}) == 1


def test_a_fast_clock_makes_only_its_own_events_late(spark, tmp_path):
    start = dt.datetime(2026, 3, 2, 8, tzinfo=dt.UTC)

    def record(source, arrival, event):
        time = (start + dt.timedelta(seconds=event)).strftime("%Y-%m-%d %H:%M:%S")
        return source, b'{"EventName": "A", "EventTime": "%s"}' % time.encode(), "t", 0, arrival, start + dt.timedelta(seconds=arrival)

    schema = "source string, value binary, topic string, partition int, offset long, timestamp timestamp"
    # The fast source's second event arrives in a later batch, 3600 s behind its first.
    batches = [[record("fast", 1, 3600), record("fast", 1, 0), record("slow", 1, 0)], [record("fast", 2, 0), record("slow", 2, 0)], [record("fast", 3, 3600), record("slow", 9, 2)]]
    for batch in batches:
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(schema).parquet(str(tmp_path / "in"))
        counts = windowed_counts_by_source(stream, str(tmp_path / "job"))
    got = {int((r["window_start"].astimezone(dt.UTC) - start).total_seconds()): r["n"] for r in counts.collect()}
    assert got == {-1: 3, 0: 3, 1: 1, 2: 1, 3599: 2, 3600: 2}
