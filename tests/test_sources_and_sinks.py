"""Connector option building, selector filters, console output and watched-folder restarts."""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

import pytest

from brook.plans import landing_jobs
from brook.sources.broker import ENVELOPE, selector_filter, selector_options
from brook.streaming.sinks import archive_envelope, kafka_records, to_console


def test_selector_options_take_exactly_one_selector():
    assert selector_options(subscribe=["a", "b"]) == {"subscribe": "a,b"}
    assert selector_options(pattern="plant\\..*") == {"subscribePattern": "plant\\..*"}
    assert json.loads(selector_options(assign={"t": [1, 0]})["assign"]) == {"t": [0, 1]}
    with pytest.raises(ValueError):
        selector_options()
    with pytest.raises(ValueError):
        selector_options(subscribe="a", pattern="b")


def test_selector_filters_match_kafka_semantics(spark, scratch_dir):
    at = datetime(2024, 1, 1, tzinfo=timezone.utc)
    topics = ["plant.events", "plant.events.eu", "plant.events.replay", "plant.events.eu.old", "xplant.events.eu"]
    rows = [(None, b"v", t, p, 0, at, 0) for t in topics for p in range(3)]
    df = spark.createDataFrame(rows, ENVELOPE)
    by_pattern = {(r["topic"], r["partition"]) for r in df.where(selector_filter(pattern="plant\\.events\\.(eu|replay)")).collect()}
    # A pattern must match the whole topic name.
    assert {t for t, _ in by_pattern} == {"plant.events.eu", "plant.events.replay"}
    assigned = {(r["topic"], r["partition"]) for r in df.where(selector_filter(assign={"plant.events": [0, 1], "plant.events.eu": [2]})).collect()}
    assert assigned == {("plant.events", 0), ("plant.events", 1), ("plant.events.eu", 2)}
    subscribed = df.where(selector_filter(subscribe="plant.events")).count()
    assert subscribed == 3


def test_kafka_record_shape(spark):
    df = spark.createDataFrame([("k", "v"), (None, "w")], "k string, v string")
    out = kafka_records(df, key="k", value="v")
    assert out.columns == ["key", "value"]
    assert [r["value"] for r in out.collect()] == [b"v", b"w"]
    env = archive_envelope(df, "topic.x", 4, "k", "v").collect()
    assert [r["topic"] for r in env] == ["topic.x", "topic.x"]
    assert all(0 <= r["partition"] < 4 for r in env)


def test_console_prints_a_table(spark, capsys):
    to_console(spark.createDataFrame([("a", 1)], "word string, n long"))
    assert "word" in capsys.readouterr().out


def _land(folder, name, text, mtime):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    os.utime(path, (mtime, mtime))


def test_forwarding_resumes_without_resending(spark, scratch_dir):
    watched, archive, checkpoint = f"{scratch_dir}/in", f"{scratch_dir}/archive", f"{scratch_dir}/cp"
    seen = []
    _land(watched, "one.txt", "first\r\nsecond\n", 1_700_000_000)
    _land(watched, "_upload.txt.tmp", "not yet\n", 1_700_000_001)
    landing_jobs.forward_lines(spark, watched, archive, checkpoint)
    seen.append(landing_jobs.read_forwarded(spark, archive).count())
    _land(watched, "two.txt", "third", 1_700_000_100)
    landing_jobs.forward_lines(spark, watched, archive, checkpoint)
    seen.append(landing_jobs.read_forwarded(spark, archive).count())
    landing_jobs.forward_lines(spark, watched, archive, checkpoint)
    seen.append(landing_jobs.read_forwarded(spark, archive).count())
    assert seen == [2, 3, 3]
    values = sorted(r["value"] for r in landing_jobs.read_forwarded(spark, archive).collect())
    assert values == ["first", "second", "third"]


def test_landed_lines_are_numbered_per_file(spark, scratch_dir):
    watched, table, checkpoint = f"{scratch_dir}/in", f"{scratch_dir}/lines", f"{scratch_dir}/cp"
    _land(watched, "a.txt", "\nx\r\ry\n", 1_700_000_000)
    _land(watched, "empty.txt", "", 1_700_000_001)
    _land(watched, ".hidden.txt", "skip\n", 1_700_000_002)
    landing_jobs.ingest_landed_lines(spark, watched, table, checkpoint)
    _land(watched, "b.txt", "z", 1_700_000_100)
    landing_jobs.ingest_landed_lines(spark, watched, table, checkpoint)
    rows = sorted((os.path.basename(r["path"]), r["line_no"], r["value"]) for r in landing_jobs.read_landed_lines(spark, table).collect())
    assert rows == [("a.txt", 1, ""), ("a.txt", 2, "x"), ("a.txt", 3, ""), ("a.txt", 4, "y"), ("b.txt", 1, "z")]


def test_text_scan_splits_all_line_endings_and_skips_hidden_files(spark, scratch_dir):
    from brook.sources.text import text_scan

    folder = f"{scratch_dir}/text"
    _land(folder, "a.txt", "a\rb\r\nc\n\nd", 1_700_000_000)
    _land(folder, "_part.tmp", "hidden\n", 1_700_000_001)
    assert sorted(r["value"] for r in text_scan(spark, folder).collect()) == ["", "a", "b", "c", "d"]
