"""Language identification by word frequencies that back off to character n-grams."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brook.llm.frames import read_table, store, whole_texts

#: Longest character n-gram for words that the model has not seen.
LONGEST_GRAM = 4
#: The labelled documents the model may learn from, and the entries it keeps for each language and length.
TRAINING_DOCUMENTS = 20_000
ENTRIES = 20_000
#: Word scores that a worker remembers.
REMEMBERED = 300_000


def _top_entries(counts: DataFrame) -> DataFrame:
    """The most frequent entries of each language and length, with the language's total at that length."""
    of = Window.partitionBy("lang", "n")
    ranked = counts.withColumn("rank", F.row_number().over(of.orderBy(F.desc("times"), "entry")))
    totals = counts.groupBy("lang", "n").agg(F.sum("times").alias("total"))
    return ranked.where(F.col("rank") <= ENTRIES).drop("rank").join(F.broadcast(totals), ["lang", "n"])


class LanguageModel:
    """Log frequencies per language: words under length 0, n-grams under 1 to ``LONGEST_GRAM``."""

    def __init__(self, rows: list):
        self.languages = sorted({r["lang"] for r in rows})
        at = {lang: i for i, lang in enumerate(self.languages)}
        # An entry that a language lacks counts as half an occurrence in the largest one, so little text is no advantage.
        largest = [max((r["total"] for r in rows if r["n"] == n), default=1) for n in range(LONGEST_GRAM + 1)]
        self.tables: list[dict[str, np.ndarray]] = [{} for _ in range(LONGEST_GRAM + 1)]
        for r in rows:
            scores = self.tables[r["n"]].setdefault(r["entry"], np.full(len(at), math.log(0.5 / largest[r["n"]])))
            scores[at[r["lang"]]] = math.log(r["times"] / r["total"])

    def word(self, word: str) -> np.ndarray:
        """Score of ``word`` in each language: its own if known, else that of its longest known n-grams."""
        known = self.tables[0].get(word)
        if known is not None:
            return known
        padded = f" {word} "
        for n in range(LONGEST_GRAM, 0, -1):
            table = self.tables[n]
            found = [table[g] for i in range(len(padded) - n + 1) if (g := padded[i : i + n]) in table]
            if found:
                return np.add.reduce(found) / len(found)
        return np.zeros(len(self.languages))


def _grams(word: Column, n: int) -> Column:
    """All character n-grams of a word between blanks, as ``(n, entry)``."""
    padded = F.concat(F.lit(" "), word, F.lit(" "))
    starts = F.sequence(F.lit(1), F.greatest(F.length(padded) - n + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.struct(F.lit(n).alias("n"), F.substring(padded, i, F.lit(n)).alias("entry")))


def training_shares(sizes: dict[str, int]) -> dict[str, float]:
    """Share of each language's documents to learn from: all of small ones, and as many of each larger one as there is room for."""
    shares, room = {}, TRAINING_DOCUMENTS
    for done, (lang, n) in enumerate(sorted(sizes.items(), key=lambda s: s[1])):
        taken = min(n, max(room // (len(sizes) - done), 1))
        shares[lang] = taken / n
        room -= taken
    return shares


def train_language_model(labelled: DataFrame) -> LanguageModel | None:
    """Learn from ``text`` and ``lang``; None without any labelled word.

    At most about ``TRAINING_DOCUMENTS`` rows are used, chosen in each language
    by a hash of the text. Counting runs in Spark; the driver gets ``ENTRIES`` rows at most for
    each language and length.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if sum(sizes.values()) > TRAINING_DOCUMENTS:
        shares = usable.sparkSession.createDataFrame(list(training_shares(sizes).items()), "lang string, share double")
        chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < F.col("share") * (1 << 40)
        usable = usable.join(F.broadcast(shares), "lang").where(chosen)
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    counts = store(usable.select("lang", words.alias("entry")).groupBy("lang", "entry").agg(F.count("*").alias("times")), "word-counts")
    grams = F.flatten(F.array(*[_grams(F.col("entry"), n) for n in range(1, LONGEST_GRAM + 1)]))
    inside = counts.select("lang", "times", F.explode(grams).alias("g")).groupBy("lang", "g.n", "g.entry").agg(F.sum("times").alias("times"))
    entries = store(counts.select("lang", F.lit(0).alias("n"), "entry", "times").unionByName(inside), "language-entries")
    rows = _top_entries(entries).collect()
    return LanguageModel(rows) if rows else None


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Language of every whole text: ``doc_id, lang_pred, score``.

    Words add up their log frequency in each language; words that the model
    does not know back off to their character n-grams. ``score`` is the share
    of the best language among all of them, by the mean over the words.

    A text that is null or has no letter gives ``und`` with score 0, as does
    every text without a model. Repeated rows and a null ``doc_id`` are kept,
    other columns are ignored, and an empty table gives no rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import regex

        known, letters = shared.value, regex.compile(r"\p{L}+")
        seen: dict[str, int] = {}  # the row of each word in ``scores``
        scores = np.empty((1 << 12, len(known.languages) if known else 0))

        def one(text: str) -> tuple[str, float]:
            words = Counter(letters.findall(text.lower()))
            if not words or known is None:
                return "und", 0.0
            nonlocal scores
            if len(seen) > REMEMBERED:
                seen.clear()
            for word in words:
                if word not in seen:
                    if len(seen) == len(scores):
                        scores = np.concatenate([scores, np.empty_like(scores)])
                    scores[len(seen)] = known.word(word)
                    seen[word] = len(seen)
            rows = np.fromiter(map(seen.__getitem__, words), "i8", len(words))
            total = np.fromiter(words.values(), "f8", len(words)) @ scores[rows]
            share = np.exp((total - total.max()) / sum(words.values()))
            best = int(total.argmax())
            return known.languages[best], float(share[best] / share.sum())

        for texts in columns:
            yield pd.DataFrame([one(t) for t in texts], columns=["lang_pred", "score"])

    found = F.pandas_udf(predict, "lang_pred string, score double")(F.col("text"))
    return whole_texts(documents).select("doc_id", found.alias("found")).select("doc_id", "found.*")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a quarter of them, by the CRC-32 of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that the held-out quarter had no part in."""
    documents = read_table(spark, data_dir, "documents")
    model = train_language_model(documents.where(~held_out(F.col("doc_id"))).select("text", "lang"))
    return identify_languages(documents, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
