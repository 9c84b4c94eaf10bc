"""Token, line and normalisation rules on small rows built here, odd ones included."""

from __future__ import annotations

import unicodedata
from collections import Counter

from pyspark.sql import functions as F

from brook.functions.text import file_lines, is_visible_file, line_count, split_words, word_count
from brook.operators import words as W

EDGE_LINES = ["red fox red", "Red fox.", " red  fox ", "", "red\tfox", "été", None]


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_words_are_raw_tokens_split_at_single_spaces(spark):
    counts = {r["word"]: r["n"] for r in W.word_counts(W.explode_words(_lines(spark, EDGE_LINES))).collect()}
    assert counts == {"": 4, "red": 3, "fox": 2, "Red": 1, "fox.": 1, "red\tfox": 1, "été": 1}


def test_token_count_is_spaces_plus_one(spark):
    df = _lines(spark, EDGE_LINES).select(F.size(split_words("value")).alias("n"), word_count("value").alias("w"))
    rows = df.collect()
    for value, row in zip(EDGE_LINES, rows):
        if value is None:
            assert row["w"] is None
        else:
            assert row["n"] == row["w"] == value.count(" ") + 1


def test_positions_count_before_removal(spark):
    words = W.explode_words_with_position(_lines(spark, ["a the b the"]))
    kept = W.drop_stop_words(words, ["the", None])
    assert sorted((r["position"], r["word"]) for r in kept.collect()) == [(1, "a"), (3, "b")]


def test_stop_words_match_exactly_and_ignore_nulls(spark):
    stop = spark.createDataFrame([("the",), ("The ",), (None,), ("",)], "value string")
    words = W.explode_words(_lines(spark, ["the The  x", None]))
    assert sorted(r["word"] for r in W.drop_stop_words(words, stop).collect()) == ["The", "x"]


def _python_lines(content: str) -> list[str]:
    if content == "":
        return []
    parts, cur, i = [], [], 0
    while i < len(content):
        ch = content[i]
        if ch == "\r" and i + 1 < len(content) and content[i + 1] == "\n":
            parts.append("".join(cur))
            cur, i = [], i + 2
            continue
        if ch in "\r\n":
            parts.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    if cur or not content.endswith(("\n", "\r")):
        parts.append("".join(cur))
    return parts


FILES = ["", "\n", "a", "a\n", "a\r\nb", "a\r\rb\n", "\n\nx", "a\n\n", "x\r", " \r\n \n", "end\r\n"]


def test_file_lines_follow_terminator_rules(spark):
    df = spark.createDataFrame([(c,) for c in FILES], "content string")
    rows = df.select("content", file_lines("content").alias("lines"), line_count("content").alias("n")).collect()
    for row in rows:
        expected = _python_lines(row["content"])
        assert row["lines"] == expected, row["content"]
        assert row["n"] == len(expected), row["content"]


def test_hidden_files_are_skipped(spark):
    df = spark.createDataFrame(
        [("/l/a.txt",), ("/l/.a.txt",), ("/l/_a.txt.tmp",), ("/l/x_y.txt",), ("/_l/b.txt",)], "path string"
    )
    assert sorted(r["path"] for r in df.where(is_visible_file("path")).collect()) == ["/_l/b.txt", "/l/a.txt", "/l/x_y.txt"]


def _python_normalised(lines):
    counts = Counter()
    for line in lines:
        if line is None:
            continue
        for token in line.split():
            t = unicodedata.normalize("NFKC", token).lower()
            start, end = 0, len(t)
            while start < end and not t[start].isalnum():
                start += 1
            while end > start and not t[end - 1].isalnum():
                end -= 1
            if t[start:end]:
                counts[t[start:end]] += 1
    return counts


def test_normalised_counts_merge_variants(spark):
    # Made-up lines: composed and decomposed accents, case, ligature, punctuation, no-break space.
    lines = ["Café café CAFÉ!", "(café) ﬁne fine", "a b \t c", "...", "", None, "Ωmega ωMEGA"]
    got = {r["word"]: r["n"] for r in W.normalized_word_counts(_lines(spark, lines)).collect()}
    assert got == dict(_python_normalised(lines))
    assert got["café"] == 4 and got["fine"] == 2
