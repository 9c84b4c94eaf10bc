"""Distributed ordering operators against brute force on small rows with a hot key."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from brook.operators import events as E
from brook.operators.ordering import global_rank, running_max


def test_global_rank_numbers_rows_in_order(spark):
    rnd = random.Random(7)
    rows = [(f"w{i:04d}", rnd.choice([1, 2, 3, 5, 8, 1000])) for i in range(500)]
    df = spark.createDataFrame(rows, "word string, n long")
    ranked = global_rank(df, [F.col("n").desc(), F.col("word").asc()], partitions=7).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    got = sorted(((r["word"], r["n"]), r["rank"]) for r in ranked)
    assert sorted(r for _, r in got) == list(range(1, len(rows) + 1))
    assert {w: rank for (w, _), rank in got} == {w: i + 1 for i, (w, _) in enumerate(expected)}


def test_global_rank_is_complete_with_extra_columns(spark):
    df = spark.range(60_000, numPartitions=5).select(
        F.xxhash64("id").alias("h"), F.col("id").cast("string").alias("text"), F.rand(3).alias("extra"))
    got = global_rank(df, [F.col("h"), F.col("text")], partitions=9).agg(F.min("rank"), F.max("rank"), F.countDistinct("rank")).first()
    assert tuple(got) == (1, 60_000, 60_000)


def test_one_outlier_leaves_no_oversized_bucket(spark):
    from brook.operators.ordering import add_order_buckets

    rows = spark.range(20_000).select(F.lit("k").alias("k"), F.col("id").alias("t")).union(
        spark.createDataFrame([("k", 2**63 - 1), ("k", -(2**63))], "k string, t long"))
    buckets, _ = add_order_buckets(rows, ["k"], "t", target_rows=1_000)
    assert max(r["count"] for r in buckets.groupBy("_bucket").count().collect()) < 3_000


def test_frequency_ranking_is_in_rank_order(spark):
    from brook.operators.words import by_frequency

    rows = [(f"w{i}", i % 17) for i in range(300)]
    ranked = by_frequency(spark.createDataFrame(rows, "word string, n long")).collect()
    assert [r["rank"] for r in ranked] == list(range(1, 301))
    assert [(r["n"], r["word"]) for r in ranked] == sorted(((n, w) for w, n in rows), key=lambda x: (-x[0], x[1]))


def test_running_max_matches_brute_force_with_hot_and_null_keys(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(3000):
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", None])
        rows.append((i, key, rnd.randint(0, 10_000), rnd.randint(-50, 50)))
    df = spark.createDataFrame(rows, "id long, k string, t long, v long")
    # Tiny buckets so the hot key spans many of them.
    out = running_max(df, ["k"], "t", F.col("v"), "m", inclusive=False, tie_order=[F.col("id")], target_rows=50)
    got = {r["id"]: r["m"] for r in out.collect()}
    for i, k, t, _ in rows:
        earlier = [v for j, k2, t2, v in rows if k2 == k and (t2, j) < (t, i)]
        assert got[i] == (max(earlier) if earlier else None), (i, k, t)


def _python_sessions(events, gap):
    out = []
    by_name = {}
    for name, t in events:
        by_name.setdefault(name, []).append(t)
    for name, times in by_name.items():
        times.sort()
        start, last, n = times[0], times[0], 1
        for t in times[1:]:
            if t - last >= gap:
                out.append((name, start, last + gap, n))
                start, n = t, 0
            last = t
            n += 1
        out.append((name, start, last + gap, n))
    return sorted(out, key=lambda r: (str(r[0]), r[1]))


def test_sessions_split_at_gaps_with_repeats_and_null_names(spark):
    rnd = random.Random(11)
    events = [(rnd.choice(["A", "A", "A", "B", None]), rnd.randint(0, 200) * 1_000_000) for _ in range(400)]
    events += [("A", 5_000_000), ("A", 5_000_000), ("A", 10_000_000)]
    df = spark.createDataFrame(events, "event_name string, us long").select(
        "event_name", F.timestamp_micros("us").alias("event_time"))
    got = E.event_sessions(df, 5_000_000).select(
        "event_name", F.unix_micros("session_start").alias("s"), F.unix_micros("session_end").alias("e"), "n")
    rows = sorted(((r["event_name"], r["s"], r["e"], r["n"]) for r in got.collect()), key=lambda r: (str(r[0]), r[1]))
    assert rows == _python_sessions(events, 5_000_000)


def test_latest_a_at_or_before_each_b(spark):
    events = [("A", 1, 10), ("A", 2, 20), ("A", 3, 20), ("B", 1, 5), ("B", 2, 20), ("B", 3, 25), ("A", 2, 19), ("B", 2, 21)]
    df = spark.createDataFrame(events, "event_name string, serial long, s long").select(
        "event_name", "serial", F.timestamp_seconds("s").alias("event_time"))
    rows = {r["b_serial"]: (r["a_serial"], r["gap_us"]) for r in E.pair_with_latest(df).collect()}
    # B1 precedes every A; B2 (first at 20 s) meets A2 (first at 19 s) and A3 at 20 s; ties go to the higher serial.
    assert rows == {1: (None, None), 2: (3, 0), 3: (3, 5_000_000)}
