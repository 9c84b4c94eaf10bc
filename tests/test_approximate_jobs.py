"""Approximate jobs checked against exact answers computed in Python from the same tables."""

from __future__ import annotations

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from brook.plans import event_jobs, stream_jobs


def _chat_words(data_dir):
    table = pq.read_table(f"{data_dir}/sentence_records.parquet", columns=["topic", "value"]).to_pylist()
    per_topic = {}
    for row in table:
        if row["value"] is None:
            continue
        line = row["value"].decode("utf-8", errors="replace")
        per_topic.setdefault(row["topic"], []).extend(line.split(" "))
    return per_topic


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_words_estimate_within_five_percent(spark, data_root, folder):
    data_dir = str(data_root / folder)
    exact = {t: len(set(ws)) for t, ws in _chat_words(data_dir).items()}
    got = {r["topic"]: r["distinct_words"] for r in stream_jobs.distinct_words_approx(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    for topic, n in exact.items():
        assert abs(got[topic] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, data_root, folder):
    data_dir = str(data_root / folder)
    counts = Counter(w for ws in _chat_words(data_dir).values() for w in ws)
    total = sum(counts.values())
    got = {r["word"]: r["n_est"] for r in stream_jobs.heavy_hitter_words_approx(spark, data_dir).collect()}
    for word, f in counts.items():
        if f >= 0.01 * total:
            assert word in got
        if f < 0.009 * total:
            assert word not in got
    for word, est in got.items():
        assert abs(est - counts[word]) <= 0.001 * total


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lag_percentiles_are_lags_near_the_exact_rank(spark, data_root, folder):
    data_dir = str(data_root / folder)
    decoded = event_jobs.distinct_decoded_events(spark, data_dir, ["event_name", "lag_us"])
    lags = {}
    for r in decoded.where("lag_us is not null").collect():
        lags.setdefault(r["event_name"], []).append(r["lag_us"])
    got = event_jobs.lag_percentiles_approx(spark, data_dir).collect()
    assert {r["event_name"] for r in got} == set(lags)
    for r in got:
        values = sorted(lags[r["event_name"]])
        m = len(values)
        for q, col in ((0.5, "p50_us"), (0.95, "p95_us"), (0.99, "p99_us")):
            target = math.ceil(q * m)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks, (r["event_name"], col)
            assert min(abs(k - target) for k in ranks) <= 0.01 * m + 1e-9, (r["event_name"], col)


def _python_normalised_counts(data_dir):
    import re
    import unicodedata

    table = pq.read_table(f"{data_dir}/sentence_records.parquet", columns=["value"]).to_pylist()
    # Characters with the Unicode White_Space property.
    space_run = re.compile(r"[\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
    counts = Counter()
    for row in table:
        if row["value"] is None:
            continue
        for token in space_run.split(row["value"].decode("utf-8", errors="replace")):
            t = unicodedata.normalize("NFKC", token).lower()
            start, end = 0, len(t)
            while start < end and not t[start].isalnum():
                start += 1
            while end > start and not t[end - 1].isalnum():
                end -= 1
            if t[start:end]:
                counts[t[start:end]] += 1
    return counts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_normalised_counts_match_python_on_the_chat_table(spark, data_root, folder):
    data_dir = str(data_root / folder)
    from brook.plans import text_jobs

    got = {r["word"]: r["n"] for r in text_jobs.normalized_word_counts(spark, data_dir).collect()}
    assert got == dict(_python_normalised_counts(data_dir))
