"""Counting laws and window boundaries, checked on generated and hand-built rows."""

from __future__ import annotations

from datetime import datetime, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brook.functions.text import file_lines, line_count
from brook.operators import words as W
from brook.operators.windows import windowed_word_counts

# Lines drawn from a small alphabet that includes spaces, tabs, CR and accents.
LINE = st.text(alphabet=st.sampled_from(list("ab .\tÉé\r")), max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), LINE), max_size=8))
def test_word_count_law(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    total = W.word_counts(W.explode_words(df)).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    assert total == sum(v.count(" ") + 1 for v in lines if v is not None)


@settings(max_examples=25, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("ab \r\n")), max_size=16))
def test_file_line_law(spark, content):
    row = spark.createDataFrame([(content,)], "content string").select(
        F.size(file_lines("content")).alias("split"), line_count("content").alias("counted")
    ).first()
    terminators = content.replace("\r\n", "\n").count("\n") + content.replace("\r\n", "\n").count("\r")
    open_tail = 1 if content and not content.endswith(("\n", "\r")) else 0
    assert row["split"] == row["counted"] == terminators + open_tail


def test_sliding_window_boundaries(spark):
    base = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = [(base.replace(second=14, microsecond=999999), "x"), (base.replace(second=15), "y"), (None, "z")]
    df = spark.createDataFrame(rows, "timestamp timestamp, word string")
    got = {(r["word"], r["window_start"].second) for r in windowed_word_counts(df).collect()}
    assert got == {("x", 5), ("x", 10), ("y", 10), ("y", 15)}


def test_window_counts_sum_to_rows_times_overlap(spark):
    base = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = [(base.replace(second=s, microsecond=u), "w") for s in range(0, 60, 7) for u in (0, 500000)]
    df = spark.createDataFrame(rows, "timestamp timestamp, word string")
    assert windowed_word_counts(df, "10 seconds", "5 seconds").agg(F.sum("n")).first()[0] == 2 * len(rows)
