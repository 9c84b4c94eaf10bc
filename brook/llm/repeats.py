"""Remove long passages that an earlier document already has."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.llm.frames import read_table, store, whole_texts
from brook.llm.words import WORD_BASES, RangeHash, in_blocks, mix, scan

#: Rounds of naming pairs of symbols; after six, a symbol stands for about six words.
ROUNDS = 6
#: Runs of one symbol are named in every third round. Each time, symbols come to depend on one more on both sides.
RUN_ROUNDS = 3
#: Passages that every worker gets to know; any other one has at most that part of all rows.
MOST_COMMON = 10_000
RUN, LEFT, RIGHT = np.uint64(0x8CB92BA72F3D8DD7), np.uint64(0x9FB21C651E98DF25), np.uint64(0xC2B2AE3D27D4EB4F)


class Symbols(NamedTuple):
    """What texts are recompressed to: each symbol's name, its number of words, and the first and last (exclusive) word that decide it."""

    names: np.ndarray
    size: np.ndarray
    low: np.ndarray
    high: np.ndarray


def recompress(names: np.ndarray, first: np.ndarray) -> Symbols:
    """Recompress whole texts, given as the names of their words.

    Half of all symbols count as left and half as right, by a bit of their name
    that changes every round; a left one and the right one after it become one
    symbol. Runs of one symbol, which hold no such pair, become one as well.
    Names are hashes of what they stand for, so equal passages get the same
    symbols in every document, but for a few at both ends, and tasks need no
    common dictionary. Wherever the words from ``low`` to ``high`` stand, the
    symbol stands too. These bounds never fall from one symbol to the next, and
    lie outside the text if its end has a part in the symbol.
    """
    n = len(names)
    opens = np.zeros(n, bool)
    opens[first[:-1][np.diff(first) > 0]] = True
    start = low = np.arange(n)
    high = low + 1
    for step in range(ROUNDS):
        if step % RUN_ROUNDS == 0:
            fresh = opens.copy()
            fresh[1:] |= names[1:] != names[:-1]
            at = np.flatnonzero(fresh)
            end = np.append(at, len(names))[1:]
            length = (end - at).astype("u8")
            names = np.where(length > 1, mix(names[at] + length * RUN), names[at])
            low, high = np.append(-1, low)[at], np.append(high, n + 1)[end]
            opens, start = opens[at], start[at]
        is_left = (names >> np.uint64(step)) & np.uint64(1) == 0
        pair = np.flatnonzero(is_left[:-1] & ~is_left[1:] & ~opens[1:])
        # A left symbol depends on the next one, a right symbol on the one before.
        low, high = np.where(is_left, low, np.append(-1, low)[:-1]), np.where(is_left, np.append(high, n + 1)[1:], high)
        names[pair] = mix(names[pair] * LEFT + mix(names[pair + 1] * RIGHT))
        kept = np.ones(len(names), bool)
        kept[pair + 1] = False
        names, opens, start, low, high = (column[kept] for column in (names, opens, start, low, high))
    return Symbols(names, np.diff(start, append=n), low, high)


def _stretches(names: np.ndarray, first: np.ndarray, window: int) -> dict[str, np.ndarray]:
    """Group neighbouring windows of each text by the longest symbol that their words alone decide.

    If such a window stands elsewhere, so does its symbol. Windows that decide
    no symbol do not ``fit``: they prove nothing and stay possible.
    """
    symbols = recompress(names, first)
    count = np.maximum(np.diff(first) - window + 1, 0)
    upto, text = np.cumsum(count), np.repeat(np.arange(len(count)), count)
    at = np.arange(len(text)) + np.repeat(first[:-1] - upto + count, count)
    # The symbols decided by a window lie in a row; neighbouring windows mostly have the same ones.
    a, b = np.searchsorted(symbols.low, at), np.searchsorted(symbols.high, at + window, "right")
    changed = np.flatnonzero((np.diff(a, prepend=-1) != 0) | (np.diff(b, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    a, b = a[changed], b[changed]
    rank = (np.minimum(symbols.size, 255).astype("u8") << np.uint64(56)) | (symbols.names >> np.uint64(8))
    best, other = np.where(a < b, a, -1), a + 1
    left = np.flatnonzero(other < b)
    while len(left):
        better = left[rank[other[left]] > rank[best[left]]]
        best[better] = other[better]
        other[left] += 1
        left = left[other[left] < b[left]]
    new = np.flatnonzero((np.diff(best, prepend=-2) != 0) | (np.diff(text[changed], prepend=-1) != 0))
    begin, best = changed[new], best[new]
    last = np.append(begin, len(at))[1:] - 1
    return {"row": text[begin], "begin": at[begin], "end": at[last], "fits": best >= 0, "symbol": symbols.names[best] if len(best) else symbols.names[:0]}


def _find_stretches(window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_blocks(batches):
            words = scan(batch.column("text"))
            s = _stretches(words.names, words.first, window)
            high, low = (RangeHash(words.names, b)(s["begin"], s["end"] + window) for b in WORD_BASES)
            offset, rows = words.first[s["row"]], pa.array(s["row"])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(rows),
                    batch.column("check").take(rows),
                    pa.array((s["begin"] - offset).astype("i4")),
                    pa.array((s["end"] - offset).astype("i4")),
                    # Without a symbol, the stretch itself stands for it.
                    pa.array(np.where(s["fits"], s["symbol"], high).view("i8")),
                    pa.array(s["fits"]),
                    pa.array(high.view("i8")),
                    pa.array(low.view("i8")),
                ],
                ["doc_id", "check", "begin", "end", "symbol", "fits", "high", "low"],
            )

    return find


def _hash_windows(window: int):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_blocks(batches):
            words = scan(batch.column("text"))
            stretches = batch.column("stretches")
            flat = stretches.flatten()
            row = np.repeat(np.arange(batch.num_rows), np.diff(stretches.offsets.to_numpy()))
            begin, end = (flat.field(k).to_numpy().astype("i8") for k in ("begin", "end"))
            count = end - begin + 1
            row, at = np.repeat(row, count), np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
            start = at + words.first[row]
            high, low = (RangeHash(words.names, b)(start, start + window) for b in WORD_BASES)
            rows = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows), batch.column("check").take(rows), pa.array(at.astype("i4")), pa.array(high.view("i8")), pa.array(low.view("i8"))],
                ["doc_id", "check", "begin", "high", "low"],
            )

    return hashed


def _cut(window: int, separator: str | None, carry: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_blocks(batches):
            first = scan(batch.column("text")).first
            n_words, n_removed, kept = np.diff(first), [], []
            for text, n, ranges in zip(batch.column("text").to_pylist(), n_words, batch.column("stretches").to_pylist(), strict=True):
                if not ranges and separator is None:
                    n_removed.append(0)
                    kept.append(text)
                    continue
                change = np.zeros(n + 1, "i8")
                for r in ranges or ():
                    change[r["begin"]] += 1
                    change[r["end"] + window] -= 1
                stays = np.cumsum(change)[:n] == 0
                n_removed.append(int(n - stays.sum()))
                raw = text.encode()
                if separator is not None:
                    kept.append(separator.encode().join(compress(raw.split(), stays)).decode())
                    continue
                starts = scan(pa.array([text])).starts
                gone = np.repeat(~np.concatenate([[True], stays]), np.diff(starts, prepend=0, append=len(raw)))
                kept.append(np.frombuffer(raw, "u1")[~gone].tobytes().decode())
            columns = [batch.column("doc_id"), pa.array(n_words), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())]
            if carry:
                columns.append(batch.column("record"))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "clean_text", *["record"] * carry])

    return cut


def _with_owner(passages: DataFrame) -> DataFrame:
    """Add ``owner``, the smallest document with the same passage, or null if no other document has it.

    The most common passages are looked up where their rows are, so that none of them fills a task.
    """
    same = ["high", "low"]
    counted = passages.groupBy(*same).agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
    owners = store(counted.where("owner < last").drop("last"), "passage-owners")
    common = owners.orderBy(F.desc("n"), *same).limit(MOST_COMMON).drop("n")
    looked_up = passages.join(F.broadcast(common), same, "left")
    others = looked_up.where("owner is null").drop("owner").join(owners.drop("n"), same, "left")
    return looked_up.where("owner is not null").unionByName(others)


def remove_repeats(documents: DataFrame, window: int = 50, separator: str | None = None, carry: bool = False) -> DataFrame:
    """Remove every word inside a ``window``-word passage that also starts in a document with a smaller id.

    Columns: ``doc_id, n_words, n_removed, clean_text``, and with ``carry`` the
    other columns inside ``record``. Kept words keep the white space after them,
    or are joined by ``separator``. Passages are judged on the texts as given.

    1. Whole texts are recompressed: rounds name runs and pairs of symbols, and
       equal passages get equal symbols inside. A symbol that only one document
       holds rules out all passages that decide it, which are most.
    2. The others are compared as stretches of neighbouring passages. A stretch
       that a smaller document has as a whole is settled with one row.
    3. What remains, mostly where repeats begin and end, is compared passage by
       passage, by 128-bit hashes.

    A null or empty text has no words. A row with a null ``doc_id`` stays whole
    and removes nothing elsewhere; rows that share an id remove nothing from
    each other. Other columns are ignored, and an empty table gives no rows.
    """
    texts = whole_texts(documents).withColumn("check", F.crc32("text"))
    fields = "doc_id long, check long, begin int, end int, symbol long, fits boolean, high long, low long"
    stretches = texts.where("doc_id is not null").mapInArrow(_find_stretches(window), fields)
    spread = stretches.groupBy("symbol").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    shared = store(spread.select("symbol", F.lit(True).alias("shared")), "shared-symbols")
    possible = stretches.join(shared, "symbol", "left").where("shared or not fits").drop("symbol", "fits", "shared")
    possible = store(possible, "possible-repeats")

    repeated = F.coalesce(F.col("owner") < F.col("doc_id"), F.lit(False)).alias("repeated")
    settled = store(_with_owner(possible).select("doc_id", "check", "begin", "end", repeated), "stretches")
    ranges = F.collect_list(F.struct("begin", "end")).alias("stretches")
    still_open = settled.where("not repeated").groupBy("doc_id", "check").agg(ranges)
    read = texts.join(still_open, ["doc_id", "check"]).select("doc_id", "check", "text", "stretches")
    windows = store(read.mapInArrow(_hash_windows(window), "doc_id long, check long, begin int, high long, low long"), "passages")
    single = _with_owner(windows).where("owner < doc_id").select("doc_id", "check", "begin", F.col("begin").alias("end"))

    gone = settled.where("repeated").drop("repeated").union(single).groupBy("doc_id", "check").agg(ranges)
    whole = whole_texts(documents, carry).withColumn("check", F.crc32("text"))
    marked = whole.join(gone, ["doc_id", "check"], "left").select("doc_id", "text", "stretches", *["record"] * carry)
    record = f", record {marked.dtypes[-1][1]}" * carry
    return marked.mapInArrow(_cut(window, separator, carry), f"doc_id long, n_words long, n_removed long, clean_text string{record}")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document, and the SHA-256 of the others joined by one space."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents"), separator=" ")
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("clean_text").cast("binary"), 256).alias("kept_sha256"))
