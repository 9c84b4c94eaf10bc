"""Payload decoding, event-time parsing, lag, validation and encoding on small made-up rows."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from brook.functions.events import PLAIN_EVENT, encode_payload, parse_event_time, payload_fields
from brook.operators import events as E
from brook.sources.broker import ENVELOPE

T0 = datetime(2024, 1, 1, 0, 0, 10, tzinfo=timezone.utc)


def _records(spark, payloads, record_time=T0):
    rows = [(None, p, "t", 0, i, record_time, 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, ENVELOPE)


# Made-up payloads covering the defects producers send.
PAYLOADS = [
    b'{"EventName": "A", "EventTime": "2024-01-01 00:00:10.500000", "Value": "2"}',
    b'{"Value": 7, "EventName": "B", "EventTime": "2024-01-01 00:00:01"}',
    b'{"EventName": "A", "EventTime": "2024-01-01 00:00:01.12", "Value": "3", "Note": "x"}',
    b'{"eventName": "A", "EventTime": "2024-01-01 00:00:01", "Value": "4"}',
    b'{"EventName": "A", "EventTime": "2024-01-01T00:00:01Z", "Value": "5"}',
    b'{"EventName": "A", "EventTime": "2024-1-1 0:0:1.5", "Value": "6"}',
    b'{"EventName": "A", "EventTime": "2024-02-30 00:00:01", "Value": "7"}',
    b'{"EventName": "A", "EventTime": "2024-01-01 00:00:01.1234567", "Value": "8"}',
    b'{"EventName": "A", "EventTime": "2024-01-01 00:00:10.1", "Value": "x9"}',
    b'{"EventName": "\xff\xfeA", "Value": "35"}',
    b'[{"EventName": "A"}]',
    b'{"EventNa',
    b"heartbeat",
    b"null",
    b"{}",
    b"",
    None,
    b'{"EventName": "A", "Value": "1"}',
]

EXPECTED_STATUS = [
    "ok", "ok", "ok", "no_name", "bad_time", "bad_time", "bad_time", "bad_time", "bad_value",
    "bad_utf8", "not_object", "not_object", "not_object", "not_object", "no_name", "null_payload",
    "null_payload", "no_time",
]


def test_decoded_fields(spark):
    rows = E.decode_events(_records(spark, PAYLOADS)).orderBy("offset").collect()
    assert [r["event_name"] for r in rows[:4]] == ["A", "B", "A", None]
    assert rows[1]["event_value"] == "7"
    assert rows[9]["event_name"] == "��A"
    assert all(r["event_name"] is None for r in rows[10:17])
    assert rows[0]["lag_us"] == -500_000
    assert rows[1]["lag_us"] == 9_000_000
    micros = E.decode_events(_records(spark, PAYLOADS[2:3])).select(F.unix_micros("event_time")).first()[0]
    assert micros == int(datetime(2024, 1, 1, 0, 0, 1, 120000, tzinfo=timezone.utc).timestamp() * 1_000_000)
    assert [r["event_time"] is None for r in rows[3:9]] == [False, True, True, True, True, False]
    assert rows[17]["lag_us"] is None


def test_event_time_ignores_session_zone(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:01.5",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        micros = df.select(F.unix_micros(parse_event_time("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert micros == int(datetime(2024, 1, 1, 0, 0, 1, 500000, tzinfo=timezone.utc).timestamp() * 1_000_000)


def test_encoding_round_trips(spark):
    rows = [(1, datetime(2024, 1, 1, 0, 0, 10, 500000), "click"), (2, datetime(2024, 1, 1), "view"), (3, None, None)]
    typed = spark.createDataFrame(rows, "event_id bigint, ts timestamp_ntz, event_type string")
    encoded = typed.select("event_id", F.col("event_type").alias("key"), encode_payload("event_type", "ts", "event_id").alias("value"))
    texts = {r["event_id"]: r["value"] for r in encoded.collect()}
    assert json.loads(texts[1]) == {"EventName": "click", "EventTime": "2024-01-01 00:00:10.500000", "Value": "1"}
    assert list(json.loads(texts[1])) == ["EventName", "EventTime", "Value"]
    assert json.loads(texts[3]) == {"Value": "3"}
    records = encoded.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("event_id").alias("offset"),
        F.lit(T0).alias("timestamp"), F.lit(0).alias("timestampType"))
    decoded = E.decode_events(records).orderBy("offset").collect()
    assert [(r["event_name"], r["event_value"]) for r in decoded] == [("click", "1"), ("view", "2"), (None, "3")]
    assert decoded[0]["event_time_text"] == "2024-01-01 00:00:10.500000"
    assert decoded[1]["event_time"] is not None


@pytest.mark.parametrize("text,ok", [
    ("2024-01-01 00:00:01", True), ("2024-01-01 00:00:01.12", True), ("2024-01-01 00:00:01.123456", True),
    ("2024-01-01 00:00:01x", False), ("2024-01-01 00:00:01.1234567", False), ("2024-02-30 00:00:01", False),
    ("2024-1-1 0:0:1.5", False), ("2024-01-01 00:00:01\n", False), ("", False),
])
def test_event_time_text_rules(spark, text, ok):
    got = spark.createDataFrame([(text,)], "t string").select(parse_event_time("t")).first()[0]
    assert (got is not None) == ok


def test_payload_json_is_strict_and_numbers_keep_their_text(spark):
    texts = ['{"EventName":"A","Value":1.50}', '{"EventName":"A","Value": 1e3 }', "{'EventName':'A'}", '{"EventName":"A"} x',
             '{"EventName":"A"},{"EventName":"B"}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = df.select("i", payload_fields("t").alias("name", "time", "value")).orderBy("i").collect()
    assert [(r["name"], r["value"]) for r in got] == [("A", "1.50"), ("A", "1e3"), (None, None), (None, None), (None, None)]


def test_times_that_a_zone_skips_are_written_as_they_are(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = spark.sql("select timestamp_ntz'2024-03-10 02:30:00' t").select(encode_payload(F.lit("a"), "t", F.lit(1)).alias("j")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert '"2024-03-10 02:30:00.000000"' in row["j"]


def test_plain_events_read_as_the_json_parser_reads_them(spark):
    # Made-up values with characters that matter to JSON, quotes or patterns.
    values = ["A", "", "a, b: 5}", "{[\u2028\u00e9\U0001f600\x7f", "tab\there", "line\nbreak", "EventName", "Value", 'a\\"b', "\\u0041", "$1", "\ufffd"]
    rows = [(i, f'"EventName": "{v}", "EventTime": "{v}","Value":"{w}"}}') for i, (v, w) in enumerate((v, w) for v in values for w in values)]
    df = spark.createDataFrame(rows, "i int, rest string")

    def fields(start):
        texts = df.select("i", F.concat(F.lit(start), "rest").alias("t"))
        return texts.select("i", payload_fields("t").alias("name", "time", "value")).orderBy("i").collect()

    # Blanks after the brace are JSON too, but not the plain form.
    assert fields("{") == fields("{  ")
    assert df.where(F.concat(F.lit("{"), "rest").rlike(PLAIN_EVENT)).count() == 64


def test_encoded_events_are_plain(spark):
    event = spark.createDataFrame([("A", datetime(2024, 1, 1), 5)], "name string, time timestamp_ntz, value long")
    assert event.where(encode_payload("name", "time", "value").rlike(PLAIN_EVENT)).count() == 1


def test_filters_on_event_time_do_not_read_it_again(spark):
    events = E.decode_events(_records(spark, [b'{"EventName": "A", "EventTime": "2026-03-02 08:00:00"}']))
    recent = events.where(F.col("event_time").isNotNull() & (F.col("event_time") <= F.col("record_time"))).select("event_time")
    plan = recent._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("try_cast(") == 1
