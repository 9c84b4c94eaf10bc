"""Search index, phrases and word history against plain Python, on lines that the tests make up."""

from __future__ import annotations

import contextlib
import io
import math
import os
from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path

from brook.operators import words as W
from brook.plans import landing_jobs, stream_jobs
from brook.streaming import tables


def land(folder, name, text, modified):
    os.makedirs(folder, exist_ok=True)
    Path(folder, name).write_bytes(text.encode())
    os.utime(f"{folder}/{name}", (modified, modified))


def test_the_index_takes_each_file_once_and_finds_words_in_one_folder(spark, scratch_dir):
    folder, index = f"{scratch_dir}/in", f"{scratch_dir}/index"

    def run():
        landing_jobs.index_landed_text(spark, folder, index, f"{scratch_dir}/cp", max_bytes_per_trigger=10)

    land(folder, "a.txt", "Caf\u00e9 x, CAFE\u0301!\n\n(x) ...\n", 1_800_000_000)
    land(folder, "b.txt", "y\r\nx", 1_800_000_001)
    run()
    land(folder, "c.txt", "caf\u00e9", 1_700_000_000)
    run()
    got = {(r["word"], os.path.basename(r["path"])): (r["n"], r["lines"]) for r in landing_jobs.read_text_index(spark, index).collect()}
    assert got == {("caf\u00e9", "a.txt"): (2, [1]), ("x", "a.txt"): (2, [1, 3]), ("y", "b.txt"): (1, [1]), ("x", "b.txt"): (1, [2]), ("caf\u00e9", "c.txt"): (1, [1])}
    assert len(landing_jobs.text_index(index).ids(spark)) == 3
    found = landing_jobs.look_up(spark, index, "caf\u00e9")
    assert {os.path.basename(r["path"]) for r in found.collect()} == {"a.txt", "c.txt"}
    assert len({f.split("part=")[1].split("/")[0] for f in found.inputFiles()} & {"x"}) == 0
    assert "PartitionFilters: [isnotnull(part" in found._jdf.queryExecution().toString()


def test_phrases_equal_plain_counts(spark):
    lines = ["New  York is new", "\u201cNew York\u201d - city", "a ... b", None, "", "one", "is new york a city"] * 3
    want = [("new", "york"), ("york", "is"), ("is", "new"), ("new", "york"), ("york", "city"), ("a", "b"), ("is", "new"), ("new", "york"), ("york", "a"), ("a", "city")]
    pairs = Counter(want * 3)
    total, first, second = sum(pairs.values()), Counter(), Counter()
    for (a, b), n in pairs.items():
        first[a] += n
        second[b] += n
    got = W.phrases(spark.createDataFrame([(t,) for t in lines], "value string"), least=4).collect()
    kept = {p: n for p, n in pairs.items() if n >= 4 and n * total > first[p[0]] * second[p[1]]}
    assert {(r["first_word"], r["second_word"]): r["n"] for r in got} == kept and kept
    for r in got:
        expected = r["n"] * math.log(r["n"] * total / (first[r["first_word"]] * second[r["second_word"]]))
        assert (r["first_n"], r["second_n"]) == (first[r["first_word"]], second[r["second_word"]]) and abs(r["score"] - expected) < 1e-9


def test_word_history_loses_no_count_when_seconds_become_minutes(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(tables, "FOLD_FOLDERS", 2)
    base = datetime(2026, 3, 2, 8, 0, 30, tzinfo=timezone.utc)
    for step in range(6):  # half an hour apart, with a restart after each
        rows = [(f"a b{step}", base + timedelta(minutes=30 * step, seconds=s)) for s in (0, 1, 1)]
        spark.createDataFrame(rows, "value string, timestamp timestamp").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        lines = spark.readStream.schema("value string, timestamp timestamp").parquet(f"{scratch_dir}/in")
        with contextlib.redirect_stdout(io.StringIO()):
            history = stream_jobs.report_word_history(lines, f"{scratch_dir}/job")
    got = Counter()
    for r in history.where("word = 'a'").collect():
        got[r["period_s"], r["n"]] += 1
    # The last two steps lie within the last hour; the others are one minute each.
    assert got == {(1, 1): 2, (1, 2): 2, (60, 3): 4}
