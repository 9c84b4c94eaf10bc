"""Clock errors, times of operation and early signs on events that the tests make up, cut into many small stretches."""

from __future__ import annotations

import random
import statistics
from collections import Counter

from pyspark.sql import functions as F

from brook.operators import ordering, producers

SCHEMA = "source string, topic string, partition int, offset long, event_name string, e long, r long"


def events_of(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA)
    return frame.withColumns({"event_time": F.timestamp_micros("e"), "record_time": F.timestamp_micros("r")}).drop("e", "r")


def test_clock_errors_equal_running_medians_across_stretches(spark):
    rnd = random.Random(3)
    rows = []
    for source, ahead in (("busy", 3600), ("calm", -90), ("one", 29)):
        for i in range({"busy": 400, "calm": 60, "one": 1}[source]):
            off = ahead if i < 200 else 0  # the busy clock is set right halfway
            rows.append((source, "t", 0, len(rows), "A", (i * 10 + off) * 10**6 - rnd.choice([0, 0, 30 * 10**6]), i * 10 * 10**6))
    got = {r["offset"]: r for r in producers.with_clock_errors(events_of(spark, rows), stretch=64).select("*", F.unix_micros("corrected_time").alias("c")).collect()}
    assert len(got) == len(rows)
    for source in ("busy", "calm", "one"):
        own = [r for r in rows if r[0] == source]
        for i, row in enumerate(own):
            median = statistics.median_low([e - r for *_, e, r in own[max(i - 50, 0) : i + 51]])
            seconds = (median + 30 * 10**6) // (60 * 10**6) * 60
            assert (got[row[3]]["clock_error_s"], got[row[3]]["c"]) == (seconds, row[5] - seconds * 10**6)
    assert got[0]["clock_error_s"] == 3600 and got[399]["clock_error_s"] == 0


def test_equipment_times_follow_the_switches_of_a_hot_source(spark, monkeypatch):
    monkeypatch.setattr(ordering, "DEFAULT_BUCKET_ROWS", 20)
    rnd = random.Random(4)
    names = [n for pair in list(producers.ON_OFF.items())[:2] for n in pair] + ["other"]
    rows = [(rnd.choice(["s", "s", "s", "t"]), "t", 0, i, rnd.choice(names), rnd.randint(0, 150) * 10**6, 0) for i in range(300)]
    want = set()
    for source in ("s", "t"):
        for on, off in producers.ON_OFF.items():
            since = None
            for at, is_on in sorted({(e, name == on) for s, _, _, _, name, e, _ in rows if s == source and name in (on, off)}):
                if is_on and since is None:
                    since = at
                elif not is_on and since is not None:
                    want.add((source, on, since, at, at - since))
                    since = None
            if since is not None:
                want.add((source, on, since, None, None))
    got = producers.on_times(events_of(spark, rows + rows[:50]))
    got = got.select("source", "on_event", F.unix_micros("started_at"), F.unix_micros("ended_at"), "duration_us").collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_precursors_equal_brute_force_across_stretches(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice("st"), "t", 0, i, rnd.choice(["a", "b", "c", None]), rnd.randint(-200, 200) * 500_000, 0) for i in range(200)]
    once = {(s, n, e) for s, _, _, _, n, e, _ in rows if n}
    pairs = Counter((x, n) for s, n, e in once for x in {b for o, b, f in once if o == s and 0 < e - f <= 10**7})
    named, preceded = Counter(n for _, n, _ in once), Counter()
    for (x, _), n in pairs.items():
        preceded[x] += n
    got = producers.precursors(events_of(spark, rows), stretch_us=20_000_000).collect()
    assert {(r["earlier_name"], r["event_name"]): r["n"] for r in got} == pairs
    for r in got:
        share = r["n"] / named[r["event_name"]]
        assert abs(r["share"] - share) < 1e-12 and abs(r["lift"] - share * len(once) / preceded[r["earlier_name"]]) < 1e-9
