"""Corpus operators against brute force, round trips and held-out labels, on small rows with odd ones among them.

All texts are made up for the tests, the phone, card and mail numbers too.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from brook.llm import language, licenses, neighbours, packing, personal_data, quality, repeats, segmentation, simhash, token_counts
from brook.llm.words import mix

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Names that the operators use inside or return, with other types.
CLASHING = "doc_id long, text string, lang string, start string, n_words string, record string, check string, fp string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(4)
    vocabulary = ["".join(rnd.choice("abcdefg") for _ in range(rnd.randint(1, 7))) for _ in range(300)]
    passage = " ".join(rnd.choice(vocabulary) for _ in range(70))
    texts = [" ".join(rnd.choice(vocabulary) for _ in range(rnd.randint(0, 400))) + "." for _ in range(60)]
    texts += [t + " " + passage + " end" for t in texts[:8]] + [texts[3]] * 4 + [texts[5].upper()]
    texts += [None, "", " \n\t ", "x", "a " * 300, "é日本 𝒳 <|endoftext|> don't  \n\n x", "word " * 20_000, "z" * 50_000]
    return [(i, t) for i, t in enumerate(texts)] + [(7, texts[7]), (None, texts[2])]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", "n", "r", "c", "f") for i, t in rows], CLASHING)


def test_packing_keeps_every_token_once_with_little_padding(documents, rows):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(BPE)
    pieces = packing.pack_documents(documents.repartition(3), BPE, window=256).collect()
    want = Counter((i, tuple([*library.encode(t or "", add_special_tokens=False).ids, 1])) for i, t in rows)
    assert sum(len(ids) * n for (_, ids), n in want.items()) == sum(p["length"] for p in pieces)
    whole = {i: ids for i, ids in want}
    windows = defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p["token_ids"], "<u4")
        assert tuple(ids) == whole[p["doc_id"]][p["start"] : p["start"] + p["length"]] and p["doc_tokens"] == len(whole[p["doc_id"]])
        windows[p["sequence_id"]].append((p["offset"], p["length"]))
    padding = 0
    for window in windows.values():
        at = 0
        for offset, length in sorted(window):
            assert offset == at
            at += length
        assert at <= 256
        padding += 0 if at & (at - 1) == 0 else 256 - at
    assert padding <= 0.02 * sum(p["length"] for p in pieces)


def test_packing_cuts_texts_that_leave_half_of_each_window_free(spark):
    frame = spark.range(1200).select(F.col("id").alias("doc_id"), F.lit("word " * 1100).alias("text")).coalesce(1)
    pieces = packing.pack_documents(frame, BPE).groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()
    total = sum(p["n"] for p in pieces)
    assert total > packing.BLOCK_TOKENS and len(pieces) * 2048 <= 1.05 * total


def test_token_counts_equal_the_library(documents, rows):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(BPE)
    got = Counter((r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(documents, BPE).collect())
    assert got == Counter((i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows)


def test_texts_with_millions_of_blanks_are_encoded(spark):
    from tokenizers import Tokenizer

    texts = ["a" + " " * 2_000_000 + "b", "\n" * 1_000_000, "x \t" * 300_000]
    want = [len(ids.ids) for ids in Tokenizer.from_file(BPE).encode_batch(texts, add_special_tokens=False)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["n_tokens"] for r in token_counts.count_tokens(frame, BPE).orderBy("doc_id").collect()] == want
    packed = packing.pack_documents(frame, BPE).groupBy("doc_id").agg(F.sum("length").alias("n")).orderBy("doc_id").collect()
    assert [r["n"] for r in packed] == [n + 1 for n in want]


def test_notices_count_whole_and_not_by_repeated_fragments(spark):
    notices = {text: label for label, text in licenses.NOTICES}
    cases = [(f"before {text}. After it", label) for text, label in notices.items()]
    cases += [("source and binary " * 13, ""), ("licensed under cc " * 3, ""), ("permission is hereby " * 40, ""), ("Licensed under CC BY 4.0", "cc-by")]
    frame = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in licenses.scan_licenses(frame).collect()}
    for i, (text, label) in enumerate(cases):
        found = set(filter(None, got[i]["labels"].split(",")))
        assert (label in found) if label else not found, text
        # Only licences that name another may bring its label.
        assert len(found) <= 1 or label in ("lgpl", "agpl", "gpl"), (text, found)


def test_many_addresses_in_one_text_take_linear_time(spark):
    import time

    text = " ".join(f"user{i}@mail{i % 7}.example" for i in range(100_000))
    frame = spark.createDataFrame([(1, text)], "doc_id long, text string")
    began = time.time()
    tokens = personal_data.marked_tokens(text, personal_data.pattern_spans(text))
    assert len(tokens) == 100_000 and {t.label for t in tokens} == {1} and time.time() - began < 20
    assert len(personal_data.find_personal_data(frame).first()["base"]) == 100_000


def test_quality_measures_equal_brute_force_and_rules_work(spark, documents, rows):
    def measures(text):
        w = words(text)
        windows = list(zip(w, w[1:], w[2:]))
        times, inside = Counter(windows), set()
        for i, window in enumerate(windows):
            if times[window] > 1:
                inside |= {i, i + 1, i + 2}
        return len(w), sum(map(len, w)), len(inside), len(w) < 50 or 100 * len(inside) > 50 * len(w)

    got = quality.judge_documents(documents).collect()
    assert Counter((r["doc_id"], r["n_words"], r["word_chars"], r["n_repeat_words"], r["base_failed"]) for r in got) == Counter(
        (i, *measures(t)) for i, t in rows)
    prose = " ".join(f"w{i}" for i in range(60)) + "."
    menu = "\n".join(" | ".join(f"m{i}{j}" for j in range(9)) for i in range(20))
    judged = quality.judge_documents(spark.createDataFrame([(1, prose), (2, prose + "\n" + menu), (3, prose + "\nAll rights reserved.")], "doc_id long, text string"))
    assert {r["doc_id"]: r["clean_text"] for r in judged.where("kept").collect()} == {1: prose, 3: prose}
    assert [r["doc_id"] for r in judged.where("not kept").collect()] == [2]


def test_prose_may_mention_a_notice_and_end_sentences_in_any_script(spark):
    prose = " ".join(f"w{i}" for i in range(60))
    kept = [prose + " and its privacy policy, all rights reserved.", *[prose + end for end in ("\u0964", "\u06d4", "\u1362", "\u17d4", "\u0589", "\u0f0d")],
            " ".join(f"\u0e01\u0e32{i}\u0e23" for i in range(60))]
    gone = [prose, prose + ".\nCopyright Example Ltd. All rights reserved."]
    frame = spark.createDataFrame(list(enumerate(kept + gone)), "doc_id long, text string")
    got = {r["doc_id"]: r["clean_text"] for r in quality.judge_documents(frame).collect()}
    assert [got[i] for i in range(len(got))] == [*kept, "", prose + "."]


@pytest.mark.parametrize("common", [1, 10_000])
def test_repeated_passages_equal_brute_force(monkeypatch, documents, rows, common):
    monkeypatch.setattr(repeats, "MOST_COMMON", common)
    first = {}
    for i, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        w = words(text)
        for p in range(len(w) - 49):
            first.setdefault(tuple(w[p : p + 50]), i)

    def expected(i, text):
        w = words(text)
        gone = np.zeros(len(w), bool)
        for p in range(len(w) - 49 if i is not None else 0):
            if first[tuple(w[p : p + 50])] < i:
                gone[p : p + 50] = True
        return i, len(w), int(gone.sum()), " ".join(x for x, g in zip(w, gone) if not g)

    got = repeats.remove_repeats(documents, separator=" ").collect()
    assert Counter((r["doc_id"], r["n_words"], r["n_removed"], r["clean_text"]) for r in got) == Counter(expected(*r) for r in rows)


def test_menus_with_one_entry_a_line_are_removed(spark):
    prose = "\n".join(f"This is line {i} of a text that says something new in each of its lines." for i in range(8))
    menu = "Home\nOur products\nLogin"
    texts = [f"{menu}\n{prose}", f"{prose}\n{menu}\nContact", f"A heading\nA subheading\n{prose}", f"Yes, all.\nNo!\nWhy?\n{prose}", "ใช่ครับ。\n好的。\n是。\n" + prose]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["clean_text"] for r in quality.judge_documents(frame).collect()}
    assert got == {0: prose, 1: prose, 2: texts[2], 3: texts[3], 4: texts[4]}


def test_symbols_stand_wherever_the_words_that_decide_them_do():
    rnd = np.random.default_rng(7)
    # Few different words, so that runs and chance repeats are common.
    texts = [rnd.integers(1, 5, n).astype("u8") for n in (0, 1, 70, 400, 0, 900)]
    texts += [np.concatenate([texts[3][50:250], texts[5][300:500]]), np.full(300, 3, "u8")]
    names, first = mix(np.concatenate(texts)), np.cumsum([0, *map(len, texts)])
    found = repeats.recompress(names.copy(), first)
    start = np.cumsum(found.size) - found.size
    assert found.size.sum() == len(names) and found.size.mean() > 4 and set(first[:-1][np.diff(first) > 0]) <= set(start)
    assert (np.diff(found.low) >= 0).all() and (np.diff(found.high) >= 0).all()
    text = np.searchsorted(first, start, "right") - 1
    here = set(zip(start.tolist(), found.size.tolist(), found.names.tolist()))
    decided = [i for i in range(len(start)) if first[text[i]] <= found.low[i] and found.high[i] <= first[text[i] + 1]]
    again = 0
    for i in decided:
        low, high = found.low[i], found.high[i]
        for t in range(len(texts)):
            for at in range(first[t], first[t + 1] - (high - low) + 1):
                if names[at] == names[low] and (names[at : at + high - low] == names[low:high]).all():
                    assert (start[i] - low + at, found.size[i], found.names[i]) in here
                    again += at != low
    assert again > 20


def test_near_duplicates_equal_brute_force(spark, documents, rows):
    got = simhash.near_duplicates(documents).collect()
    prints = {(i, simhash.fingerprint(t or "")) for i, t in rows}
    assert {(r["doc_id"], int(r["fingerprint"], 16)) for r in got} == prints and len(got) == len(rows)


def test_one_row_of_each_near_duplicate_group_stays(spark):
    import corpus_pipeline

    rnd = random.Random(6)
    a, b, c, d = (" ".join(str(rnd.random()) for _ in range(60)) for _ in range(4))
    # Row 5 stands for two texts, of which one is a copy of row 3; c has no id at all, and d comes twice with one.
    rows = [(3, a), (3, a), (5, a), (5, b), (None, b), (None, c), (None, c), (7, d), (7, d), (None, d)]
    frame = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, high string").repartition(3)
    got = corpus_pipeline.one_of_each_group(spark, frame, "")
    assert got.columns == frame.columns
    assert Counter((r["doc_id"], r["text"]) for r in got.collect()) == Counter([(3, a), (5, b), (None, c), (7, d)])


@pytest.mark.parametrize("distance", [1, 2, 3])
@pytest.mark.parametrize("crowd", [1, 64])
def test_fingerprint_links_keep_every_component(spark, monkeypatch, distance, crowd):
    from brook.llm.components import connected_components

    monkeypatch.setattr(simhash, "CROWD", crowd)
    rnd = random.Random(distance)
    prints = {rnd.getrandbits(64) for _ in range(40)}
    for _ in range(160):
        near = rnd.choice(sorted(prints))
        for _ in range(rnd.randint(1, 3)):
            near ^= 1 << rnd.randrange(64)
        prints.add(near)
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    frame = spark.createDataFrame([(s,) for s in signed.values()], "fp long")
    found = {r["node"]: r["component"] for r in connected_components(simhash.link_fingerprints(frame, distance)).collect()}
    label = {p: signed[p] for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= distance and label[a] > label[b]:
                    label[a], changed = label[b], True
    assert {signed[p]: found.get(signed[p], signed[p]) for p in prints} == {signed[p]: label[p] for p in prints}


def test_personal_data_patterns_and_links():
    def brute(t):
        found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", t)]
        found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", t) if all(int(x) <= 255 for x in m[0].split("."))]
        cards = ((m, re.sub("[^0-9]", "", m[0])) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", t))
        found += [("card", m) for m, d in cards if 16 <= len(d) <= 19 and personal_data.luhn(d)]
        phones = re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", t)
        found += [("phone", m) for m in phones if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        return [(k, m.start(), m.end()) for k, m in found]

    rnd = random.Random(2)
    for _ in range(20_000):
        text = "".join(rnd.choice("01259..@@a-+ ( )b") for _ in range(rnd.randint(0, 40)))
        assert [(personal_data.KINDS[k], a, b) for k, a, b in personal_data.pattern_spans(text)] == brute(text)


def test_a_repeated_number_is_found_without_its_country_code(spark):
    rnd = random.Random(8)
    lines = [f"call +1 ({rnd.randint(200, 999)}) 555-{rnd.randint(1000, 9999)} or buy {rnd.randint(1, 99)} of 20{rnd.randint(10, 30)}" for _ in range(300)]
    odd = ["call +1 (604) 555-8016 now, later (604) 555-8016 again", None, "", "no data at all"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(lines + odd)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in personal_data.find_personal_data(frame, replace=True).collect()}
    assert got[300]["clean_text"].startswith("call [PHONE] now, later ") and "555-8016" not in got[300]["clean_text"]
    assert [got[i]["clean_text"] for i in (301, 302, 303)] == ["", "", "no data at all"]
    assert not any(got[i]["added"] for i in range(300))


def test_a_proven_number_is_found_however_it_is_written(spark):
    rnd = random.Random(9)
    lines = [f"call +1-{rnd.randint(200, 999)}-555-{rnd.randint(1000, 9999)} or order {rnd.randint(10**9, 10**10)} by 20{rnd.randint(10, 30)}" for _ in range(300)]
    # Made-up numbers.
    pairs = [("+1-604-555-8016", "604-555-8016"), ("+16045558016", "6045558016"), ("+1 604 555 8016", "604.555.8016"), ("+1-604-555-8016", "604 555 8016"),
             ("+442079460958", "020 7946 0958"), ("+1-604-555-8016", "(604) 555-8016")]
    texts = [f"call {a} now, later {b} again" for a, b in pairs] + [f"call {b} now, later {a} again" for a, b in pairs]
    other = "call +1-604-555-8016 now, order 6045558017 again"
    frame = spark.createDataFrame(list(enumerate([*lines, *texts, other])), "doc_id long, text string")
    got = {r["doc_id"]: r for r in personal_data.find_personal_data(frame, replace=True).collect()}
    assert {got[300 + i]["clean_text"] for i in range(len(texts))} == {"call [PHONE] now, later [PHONE] again"}
    assert not any(got[i]["added"] for i in [*range(300), 300 + len(texts)])


def test_secrets_are_masked_wherever_they_stand(spark):
    # Made-up secrets.
    texts = [
        'set token = "9f3ab27c61d0" here, then send 9f3ab27c61d0 and 9f3ab27c61d0 again',
        "first 7Hq2-xx81kd then API_KEY: 7Hq2-xx81kd.",
        "commit 9f3ab27c61d0 has no secret, nor has the password: unknown",
        None,
        "token = " * 50_000,
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["clean_text"] for r in personal_data.find_personal_data(frame, replace=True).collect()}
    assert got[0] == 'set token = "[SECRET]" here, then send [SECRET] and [SECRET] again'
    assert got[1] == "first [SECRET] then API_KEY: [SECRET]."
    assert (got[2], got[3], got[4]) == (texts[2], "", texts[4])


def test_languages_of_held_out_documents(spark):
    rnd = random.Random(1)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["str", "en", "ge", "ich"], "cc": ["eau", "oi", "que", "ent"]}
    docs = [(i, " ".join("".join(rnd.choice(parts[c]) for _ in range(3)) for _ in range(20)), c) for i, c in enumerate(list(parts) * 60)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    model = language.train_language_model(frame.where("doc_id % 4 <> 2"))
    got = language.identify_languages(frame.where("doc_id % 4 = 2"), model).collect()
    assert np.mean([r["lang_pred"] == docs[r["doc_id"]][2] for r in got]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "")], "doc_id long, text string")
    assert {r["lang_pred"] for r in language.identify_languages(odd, model).collect()} == {"und"}


def test_a_language_with_little_text_wins_no_other_documents(spark):
    rnd = random.Random(3)
    known = ["".join(rnd.choice("abcdefghij") for _ in range(5)) for _ in range(3000)]
    docs = [(i, " ".join(rnd.choice(known) for _ in range(60)), "aa") for i in range(200)] + [(200, "ka lo mi tu ka lo mi tu ne so", "rare")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    got = language.identify_languages(frame, language.train_language_model(frame)).collect()
    assert all(r["lang_pred"] == docs[r["doc_id"]][2] for r in got)


def test_training_sample_keeps_rare_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_DOCUMENTS", 100)
    assert language.training_shares({"aa": 1000, "bb": 5, "cc": 400}) == {"bb": 1.0, "cc": 47 / 400, "aa": 48 / 1000}
    docs = [(f"common{i}", "aa") for i in range(5000)] + [("seldom", "rare")]
    model = language.train_language_model(spark.createDataFrame(docs, "text string, lang string"))
    assert model.languages == ["aa", "rare"]


def test_neighbours_equal_brute_force(spark):
    rnd = np.random.default_rng(5)
    vectors = [(i, [float(x) for x in rnd.normal(size=6)]) for i in range(400)]
    vectors += [(400 + i, vectors[0][1]) for i in range(100)] + [(7, vectors[7][1]), (900, None), (1000, [1.0, None] * 3), (1100, [float("nan")] * 6), (1200, [1.0])]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    usable = {i: np.floor(np.array(v) * 1024).astype("i8") for i, v in vectors[:501]}
    want = set()
    for q in (i for i in usable if i % 10 == 0):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:10]
        want |= {(q, n, i, -s) for n, (s, i) in enumerate(best, 1)}
    for size in (2048, 8):
        got = neighbours.nearest_neighbours(frame, frame.where("vec_id % 10 = 0"), group_queries=size)
        assert {tuple(r) for r in got.collect()} == want


def test_segmentations_follow_their_probabilities_and_decode(spark, documents, rows):
    lattices = segmentation.load_lattices(PIECES, 1.0)
    start = lattices.starts_of(["▁the"])
    drawn, chance, n = Counter(), {}, 4000
    for sample in segmentation.sample_segmentations(lattices, start * n, 2, list(range(n))):
        assert len({tuple(s) for s, _, _ in sample}) == 2
        drawn[tuple(sample[0][0])] += 1
        chance |= {tuple(s): np.exp(p) for s, p, _ in sample}
    assert all(abs(drawn[s] / n - p) < 0.04 for s, p in chance.items())
    decoded = segmentation.decode_tokens(segmentation.encode_samples(documents, PIECES, 2), PIECES).collect()
    assert {(r["doc_id"], r["text"]) for r in decoded} == {(i, t or "") for i, t in rows}


def test_segmentations_of_a_table_decode_to_its_texts(spark, data_root):
    got = segmentation.document_segmentations(spark, str(data_root / "odd"))
    assert got.count() > 0 and got.where("restored is not true").count() == 0


def test_licence_phrases_and_notices(spark):
    texts = ["x MIT License y mit-license", "Licensed under CC BY-NC 4.0.", "licensed under the  new Apache License, version 2.0", None, "", "lİcense mit lİcense",
             "permission is hereby granted free of charge to every person obtaining a copy of this software and its associated documentation files the software to deal "
             "in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(1, texts[1])], "doc_id long, text string")
    got = {r["doc_id"]: r for r in licenses.scan_licenses(frame).collect()}
    assert (got[0]["n_base"], got[0]["first_word"], got[0]["last_word"], got[0]["labels"]) == (2, 1, 4, "mit")
    assert [got[i]["labels"] for i in (1, 2, 3, 4, 5, 6)] == ["cc-by-nc", "apache", "", "", "", "mit"]


def test_a_notice_repeated_many_times_is_found_each_time(spark):
    times = [1, 2, 3, 4, 50]
    frame = spark.createDataFrame([(n, "All rights reserved. " * n) for n in times], "doc_id long, text string")
    got = {r["doc_id"]: r for r in licenses.scan_licenses(frame).collect()}
    assert all((got[n]["labels"], got[n]["score"]) == ("all-rights-reserved", 1.0) for n in times)
    assert [(s["start"], s["end"]) for s in got[50]["spans"]] == [(3 * i, 3 * i + 3) for i in range(50)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [
        packing.pack_documents(docs, BPE), token_counts.count_tokens(docs, BPE), quality.judge_documents(docs), repeats.remove_repeats(docs),
        simhash.near_duplicates(docs), personal_data.find_personal_data(docs), licenses.scan_licenses(docs), segmentation.encode_samples(docs, PIECES),
        language.identify_languages(docs, language.train_language_model(docs)), neighbours.nearest_neighbours(vectors, vectors),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_keeps_the_columns_of_documents(spark, data_root):
    import corpus_pipeline

    folder = str(data_root / "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() == docs.count()
