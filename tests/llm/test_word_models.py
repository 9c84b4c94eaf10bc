"""Source divergence, fill-in-middle and n-gram scores against brute force and exact round trips. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from brook.llm import divergence, fill_in_middle, language_model

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
#: Columns named like those that the operators make themselves, with other types.
CLASHING = ("form int, output int, term int, docs string, n string, p string, none string, item int, levels string, row string, "
            "names string, record string, rank string")


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(5)
    vocabulary = ["".join(rnd.choice("abcDEé中") for _ in range(rnd.randint(1, 20))) for _ in range(120)]
    made = [(i, f"{'xy'[i % 5 == 0]}", rnd.choice(["s1", "s2", "s3", None]), " ".join(rnd.choice(vocabulary[: 20 + i]) for _ in range(rnd.randint(0, 80))))
            for i in range(90)]
    odd = ["", None, " \n", "a<P>b", "x", "𝒳é中", "K", "word " * 30_000, "z" * 100_000, "z" * 100_000, "z" * 99_999, "a1b2 c-d's"]
    made += [(100 + i, "x", "s1", t) for i, t in enumerate(odd)]
    return [*made, made[3], made[3], (None, None, None, "no id"), (7, "x", "s2", "another text"), (200, "alone", "s9", "few words"), (201, "alone", "s8", None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")
    return frame.selectExpr("*", *[f"cast(7 as {c.split()[1]}) {c.split()[0]}" for c in CLASHING.split(", ")]).repartition(3)


def divergence_of(rows):
    """The whole report from plain counts, every kept term of every two sources visited."""
    holds, counts = defaultdict(Counter), defaultdict(Counter)
    for _, lang, source, text in rows:
        found = Counter(re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(LOWER)))
        holds[lang or ""].update(found.keys())
        counts[lang or "", source or ""].update(found)
    out = set()
    for lang, documents in holds.items():
        kept = [t for t, n in documents.items() if n >= 3]
        sources = {s: c for (of, s), c in counts.items() if of == lang}
        sources[None] = sum(sources.values(), Counter())
        totals = {s: sum(c[t] for t in kept) for s, c in sources.items()}
        shares = {s: [1 + 10**9 * (c[t] + 1) // (totals[s] + len(kept)) for t in kept] for s, c in sources.items()}
        usual = shares.pop(None)
        for s, own in shares.items():
            pairs = [(-sum((p - q) ** 2 // q for p, q in zip(own, other)), o) for o, other in shares.items() if o != s]
            terms = [(-((p - q) ** 2 // q), t) for t, p, q in zip(kept, own, usual) if sources[s][t] and p > q]
            for part, items in (("pair", pairs), ("term", terms)):
                ranked = sorted(items, key=lambda r: (r[0], r[1].encode()))[: 200 if part == "term" else None]
                out |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


def test_source_divergence_equals_brute_force(documents, rows):
    got = divergence.source_divergence(documents).collect()
    want = divergence_of(rows)
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert any(r["value"] > 0 for r in got) and {(r["lang"], r["source"], r["value"]) for r in got if r["lang"] == "alone"} == {("alone", "s8", 0), ("alone", "s9", 0)}


def test_pointers_sort_terms_of_any_length():
    rnd = random.Random(1)
    terms = [rnd.choice([b"a", b"ab"]) * rnd.choice([1, 4, 7, 8, 9, 16, 17]) for _ in range(400)]
    lengths = np.array([len(t) for t in terms])
    order, run = divergence.sort_pointers(np.frombuffer(b"".join(terms), "u1"), np.cumsum(lengths) - lengths, lengths)
    spelled = [terms[i] for i in order]
    assert spelled == sorted(terms) and run.tolist() == [sorted(set(terms)).index(t) for t in spelled]


def middles_of(doc_id, text):
    sha = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, three, four = (int(sha[i : i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or three % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    low, high = sorted((one % (n + 1), two % (n + 1)))
    first, middle, last = text[:low], text[low:high], text[high:]
    form = "spm" if four % 100 < 20 else "psm"
    made = f"<S>{last}<P>{first}<M>{middle}" if form == "spm" else f"<P>{first}<S>{last}<M>{middle}"
    return doc_id, n, form, low, high - low, made


def test_middles_move_to_the_end_and_back(documents, rows):
    arranged = fill_in_middle.rearrange_documents(documents)
    got = fill_in_middle.restore_documents(arranged).join(arranged.select("output_sha256", "output").distinct(), "output_sha256")
    want = Counter((*middles_of(i, t or ""), t or "") for i, _, _, t in rows)
    assert Counter(tuple(r) for r in got.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "text").collect()) == want
    hashes = got.where((F.sha2("output", 256) != F.col("output_sha256")) | (F.sha2("text", 256) != F.col("restored_sha256")))
    assert hashes.count() == 0 and {r["form"] for r in got.select("form").distinct().collect()} == {"psm", "spm", "plain"}


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)), None]


def test_scores_follow_exact_counts(spark, documents, rows):
    # Words up to w59999 once each, so that most words are rare and the filter has some 200 KB.
    long = " ".join(f"w{i}" for i in range(60_000)) + " the" * 70_000
    more = spark.createDataFrame([(500, long)], "doc_id long, text string")
    model = language_model.train_model(documents.where("doc_id < 60").select("text").unionByName(more.select("text")))
    trained = [tokens(t) for i, _, _, t in rows if i is not None and i < 60] + [tokens(long)]
    words = Counter(w for text in trained for w in text)
    pairs = Counter(p for text in trained for p in zip([None, *text], text))
    total, room = sum(words.values()), sum(words.values()) + 0.1 * (len(words) + 1)
    assert (model.total, model.terms) == (total, len(words))
    assert len(list(model.parts(70_000))) in (3, 4)

    def order(row):
        return row[0] is None, row[0] or 0, row[1], round(row[3], 6)

    def want(doc_id, text):
        found = tokens(text)
        share = [(pairs[p] + 20 * (words[p[1]] + 0.1) / room) / (words[p[0]] + 20) for p in zip([None, *found], found)]
        return doc_id, len(found), sum(w in words for w in found), sum(math.log10((words[w] + 0.1) / room) for w in found), sum(map(math.log10, share))

    texts = [(i, t) for i, _, _, t in rows] + [(500, long)]
    both = documents.select("doc_id", "text", "levels", "row").unionByName(more, allowMissingColumns=True)
    got = language_model.score_texts(both, model).collect()
    assert {tuple(r) for r in language_model.score_texts(both, model, part_bytes=70_000).collect()} == {tuple(r) for r in got}
    for have, exact in zip(sorted(got, key=order), sorted((want(*r) for r in texts), key=order), strict=True):
        assert tuple(have)[:3] == exact[:3] and have["base_score"] == pytest.approx(exact[3], abs=1e-6)
        assert have["score"] <= 0 and have["score"] == pytest.approx(exact[4], rel=0.25)


def test_a_model_prefers_text_like_its_own(spark):
    rnd = random.Random(2)
    follow = {w: rnd.sample(range(50), 3) for w in range(50)}

    def text():
        word, out = 0, []
        for _ in range(60):
            word = rnd.choice(follow[word])
            out.append(f"t{word}")
        return out

    model = language_model.train_model(spark.createDataFrame([(" ".join(text()),) for _ in range(300)], "text string"))
    held_out = [text() for _ in range(20)]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(held_out)] + [(100 + i, " ".join(sorted(t))) for i, t in enumerate(held_out)], "doc_id long, text string")
    scores = {r["doc_id"]: r for r in language_model.score_texts(frame, model).collect()}
    assert all(scores[i]["score"] > scores[100 + i]["score"] and scores[i]["score"] > scores[i]["base_score"] for i in range(20))


def test_empty_tables_give_no_rows(documents):
    none = documents.where("false")
    assert divergence.source_divergence(none).count() == 0
    assert fill_in_middle.restore_documents(fill_in_middle.rearrange_documents(none)).count() == 0
    model = language_model.train_model(none)
    assert language_model.score_texts(none, model).count() == 0
    assert all(r["score"] <= 0 and r["n_known"] == 0 for r in language_model.score_texts(documents, model).collect())
