"""Score texts with an n-gram model that a log-frequency Bloom filter holds.

Word and pair counts of the whole training text are rounded on a logarithmic
scale to a level. The filter holds every entry once for each level up to its
own, so probing level after level until one is missing gives the count back.
It grows with the training text. Its bits lie in blocks by ranges of names, which
Spark builds apart and workers get in parts of bounded size: a small filter in
one, a large one in several passes over the texts, with the same scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.llm.frames import read_table, store, whole_texts
from brook.llm.words import WORD_BASES, in_blocks, mix, scan

#: Name of the token that ends every text and comes before the next one's first word.
END = np.uint64(0x9FB21C651E98DF25)
#: Lowest bit of every name: set for words, not for pairs.
WORD = np.uint64(1)
#: Ratio of the counts of two levels, and the highest level.
RATIO = 1.5
LEVELS = 100
#: Filter bits for each entry and level, and bits that a probe reads.
ENTRY_BITS = 12
PROBES = 8
#: Filter blocks for each shuffle partition, and rows that a task gathers before it adds them up.
PARTITION_BLOCKS = 16
GATHERED_ROWS = 4_000_000
#: Bytes of filter that workers hold at a time.
PART_BYTES = 128 << 20
#: A word with at least this share of all training tokens is looked up in the workers; at most as many exist as its inverse.
FREQUENT_SHARE = 1e-6
#: Count that every word gets on top of its own, and how many occurrences of a word weigh as much as the model without it.
ADDED = 0.1
PRIOR_WEIGHT = 20.0
#: Bytes of text whose tokens are counted together.
SLICE_BYTES = 8_000_000

MODEL = "name long, n long, block long, bits binary"
SCORED = "row long, doc_id long, n_tokens long, frequent_known long, frequent_score double, score double, names array<long>, times array<long>"


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Names of the words of all texts, each text followed by ``END``; and where each text begins, with the end of the last."""
    words = scan(pc.ascii_lower(texts))
    return np.insert(words.names | WORD, words.first[1:], END), words.first + np.arange(len(words.first))


def pair_names(names: np.ndarray) -> np.ndarray:
    """Name of every token together with the one before it."""
    before = np.concatenate([[END], names[:-1]])
    return mix(before * np.uint64(WORD_BASES[0]) + names * np.uint64(WORD_BASES[1])) & ~WORD


def level_counts() -> np.ndarray:
    """Mean of the whole numbers that each level stands for, from level 0."""
    edges = np.ceil(RATIO ** np.arange(LEVELS + 1.0))
    return np.concatenate([[0.0], (edges[:-1] + np.maximum(edges[1:] - 1, edges[:-1])) / 2])


def block_of(names: np.ndarray, blocks: int) -> np.ndarray:
    """Block of each entry; it rises with the name."""
    return (names >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)


def places(names: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the first probe of each entry at a level lies, as a share of 2**64, and how far apart its probes are."""
    place = mix(names + np.uint64(level * WORD_BASES[1] % (1 << 64)))
    return place, place << np.uint64(32) | place >> np.uint64(32) | np.uint64(1)


def bit_at(place: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    return ((place >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).view("i8")


def add_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Names in order, each once, with the sum of its counts."""
    names, n = (np.concatenate(c) for c in zip(*parts, strict=True))
    order = np.argsort(names)
    names, n = names[order], n[order]
    at = np.flatnonzero(np.append(True, names[1:] != names[:-1])[: len(names)])
    return names[at], np.add.reduceat(n, at) if len(at) else n


def fill_block(names: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Packed bits of a block with these entries, each set for every level up to its own."""
    levels = np.floor(np.log(n) / np.log(RATIO)).astype("i8") + 1
    bits = np.zeros(int(levels.sum()) * ENTRY_BITS // 8 * 8 + 8, bool)
    for level in range(1, int(levels.max()) + 1):
        names, levels = names[levels >= level], levels[levels >= level]
        place, step = places(names, level)
        for _ in range(PROBES):
            bits[bit_at(place, len(bits))] = True
            place += step
    return np.packbits(bits)


def build_blocks(blocks: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add up the counts of whole blocks; give the words' counts and each block's bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, more, rows = (np.empty(0, "u8"), np.empty(0, "i8")), [], 0
        for batch in batches:
            more.append((batch.column(0).to_numpy().view("u8"), batch.column(1).to_numpy()))
            rows += batch.num_rows
            if rows > max(GATHERED_ROWS, len(held[0])):
                held, more, rows = add_up([held, *more]), [], 0
        names, n = add_up([held, *more])
        word = names & WORD == WORD
        yield _model_rows(names[word].view("i8"), n[word], None, None)
        block = block_of(names, blocks)
        edges = np.append(np.flatnonzero(np.append(True, block[1:] != block[:-1])[: len(block)]), len(block))
        for start, end in zip(edges, edges[1:], strict=False):
            yield _model_rows(None, None, [int(block[start])], [fill_block(names[start:end], n[start:end]).tobytes()])

    return run


def _model_rows(*columns: np.ndarray | list | None) -> pa.RecordBatch:
    count = max(len(c) for c in columns if c is not None)
    fields = [c.split() for c in MODEL.split(", ")]
    kinds = [pa.binary() if kind == "binary" else pa.int64() for _, kind in fields]
    arrays = [pa.nulls(count, kind) if c is None else pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])


@dataclass
class FilterPart:
    """Packed bits of the blocks from ``first`` on, out of ``blocks``; ``edges`` are their first bytes, and the end."""

    bits: np.ndarray
    edges: np.ndarray
    first: int
    blocks: int

    def levels(self, names: np.ndarray) -> np.ndarray:
        """Level of each entry in these blocks, 0 for any other. Names in order are found fastest."""
        found = np.zeros(len(names), "u1")
        block = block_of(names, self.blocks).view("i8") - self.first
        left = np.flatnonzero((block >= 0) & (block < len(self.edges) - 1))
        start, size = self.edges[block[left]] * 8, np.diff(self.edges)[block[left]].astype("u8") * np.uint64(8)
        left, start, size = left[size > 0], start[size > 0], size[size > 0]
        for level in range(1, LEVELS + 1):
            place, step = places(names[left], level)
            for _ in range(PROBES):
                at = start + bit_at(place, size)
                held = np.flatnonzero(self.bits[at >> 3] << (at & 7).astype("u1") & 128)
                left, start, size, place, step = left[held], start[held], size[held], place[held] + step[held], step[held]
            if not len(left):
                break
            found[left] = level
        return found


@dataclass
class NgramModel:
    """Counts of the training text: ``total`` tokens, ``terms`` different ones, and the words' counts and filter blocks."""

    total: int
    terms: int
    blocks: int
    rows: DataFrame

    @cached_property
    def frequent(self) -> tuple[np.ndarray, np.ndarray]:
        """Names and counts of the words that make up at least ``FREQUENT_SHARE`` of the text."""
        rows = self.words().where(F.col("n") >= self.total * FREQUENT_SHARE).toArrow()
        names, n = rows["name"].to_numpy().astype("u8"), rows["n"].to_numpy()
        order = np.argsort(names)
        return names[order], n[order]

    def words(self) -> DataFrame:
        return self.rows.where("bits is null").select("name", "n")

    def parts(self, size: int) -> Iterator[FilterPart]:
        """The filter in parts of at most ``size`` bytes, one after the other."""
        kept = self.rows.where("bits is not null")
        sizes = np.zeros(self.blocks, "i8")
        for row in kept.select("block", F.length("bits").alias("size")).toLocalIterator():
            sizes[row["block"]] = row["size"]
        first = 0
        while first < self.blocks:
            last = first + max(1, int(np.searchsorted(np.cumsum(sizes[first:]), size, "right")))
            edges = np.append(0, np.cumsum(sizes[first:last]))
            bits = np.zeros(edges[-1], "u1")
            for row in kept.where(F.col("block").between(first, last - 1)).select("block", "bits").toLocalIterator():
                at = edges[row["block"] - first]
                bits[at : at + len(row["bits"])] = np.frombuffer(row["bits"], "u1")
            yield FilterPart(bits, edges, first, self.blocks)
            first = last


def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``name, n`` for every word and every pair of a slice of text."""
    for batch in in_blocks(batches, size=SLICE_BYTES):
        names, _ = tokens(batch.column(0))
        for entries in (names, pair_names(names)):
            entries, n = np.unique(entries, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(entries.view("i8")), pa.array(n)], ["name", "n"])


def train_model(texts: DataFrame) -> NgramModel:
    """Count every word and word pair of ``text`` and build the filter from all of them."""
    blocks = PARTITION_BLOCKS * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = texts.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(count_tokens, "name long, n long")
    block = F.shiftright(F.shiftrightunsigned("name", 32) * blocks, 32)
    rows = store(found.repartition(block).mapInArrow(build_blocks(blocks), MODEL), "ngram-model")
    total, terms = rows.agg(F.sum("n"), F.count("n")).first()
    return NgramModel(total or 0, terms, blocks, rows)


def score_texts(documents: DataFrame, model: NgramModel, part_bytes: int = PART_BYTES) -> DataFrame:
    """Log10 probability of every whole text: ``doc_id, n_tokens, n_known, base_score, score``.

    Tokens are words with A-Z lower-cased and one end. ``score`` is that of the
    pairs model: the share of a token after the one before it, drawn towards
    its share in all text, from counts that the filter gives back. ``base_score``
    multiplies exact single shares; ``n_known`` counts tokens of the training text.
    Words frequent there are looked up in the workers, the others by a join.

    A null or empty text is its end alone. Repeated rows and a null ``doc_id``
    are kept, other columns are ignored, and an empty table gives no rows. A
    model of no text gives every token the same share. A long text is scored
    alone, in about 50 times its size.
    """
    spark = documents.sparkSession
    frame, parts = whole_texts(documents).withColumn("levels", F.lit(b"")), model.parts(part_bytes)
    part = next(parts)
    while (following := next(parts, None)) is not None:
        shared = spark.sparkContext.broadcast(part)
        frame = store(frame.mapInArrow(_probe(lambda shared=shared: shared.value), frame.schema), "ngram-levels")
        part = following
    shared = spark.sparkContext.broadcast((part, *model.frequent))
    scored = store(frame.mapInArrow(_score(lambda: shared.value, model.total, model.terms), SCORED), "text-scores")

    rare = scored.select("row", F.inline(F.arrays_zip("names", "times"))).withColumnRenamed("names", "name")
    share = (F.coalesce("n", F.lit(0)) + ADDED) / (model.total + ADDED * (model.terms + 1))
    looked_up = rare.join(model.words(), "name", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("rare_known"), F.sum(F.col("times") * F.log10(share)).alias("rare_score"))
    return scored.join(looked_up, "row", "left").select(
        "doc_id", "n_tokens", (F.col("frequent_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (F.col("frequent_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"), "score")


def _levels(batch: pa.RecordBatch, words: tuple[np.ndarray, np.ndarray], pairs: np.ndarray, part: FilterPart) -> np.ndarray:
    """Levels of each token and of its pair: those found before, and those of ``part``. Each different one is looked up once."""
    found = np.stack([part.levels(unique)[back] for unique, back in (words, np.unique(pairs, return_inverse=True))], 1)
    before = b"".join(batch.column("levels").to_pylist())
    return np.maximum(found, np.frombuffer(before, "u1").reshape(-1, 2)) if before else found


def _probe(part: Callable[[], FilterPart]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_blocks(batches):
            names, starts = tokens(batch.column("text"))
            levels = _levels(batch, np.unique(names, return_inverse=True), pair_names(names), part())
            held = pa.array([levels[a:b].tobytes() for a, b in zip(starts, starts[1:], strict=False)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], held], batch.schema.names)

    return run


def _score(shared: Callable[[], tuple], total: int, terms: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, frequent, frequent_n = shared()
        row, count_at, room = TaskContext.get().partitionId() << 40, level_counts(), total + ADDED * (terms + 1)
        for batch in in_blocks(batches):
            names, starts = tokens(batch.column("text"))
            words, back = np.unique(names, return_inverse=True)
            levels = _levels(batch, (words, back), pair_names(names), part)
            own, pair = np.minimum(count_at[levels], max(total, 1)).T
            before = np.concatenate([own[names == END][:1], own[:-1]])
            pair = np.where(own > 0, np.minimum(pair, before), 0)  # a pair needs both its words
            shares = (pair + PRIOR_WEIGHT * (own + ADDED) / room) / (before + PRIOR_WEIGHT)
            score = np.add.reduceat(np.log10(np.minimum(shares, 1)), starts[:-1])

            at = np.minimum(np.searchsorted(frequent, words), max(len(frequent) - 1, 0))
            listed = frequent[at] == words if len(frequent) else np.zeros(len(words), bool)
            exact = np.where(listed, np.log10((frequent_n[at] if len(frequent) else 0) + ADDED) - np.log10(room), 0)[back]
            known = listed[back]
            text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[~known]
            order = np.lexsort((names[~known], text))
            text, rare = text[order], names[~known][order]
            opens = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (rare[1:] != rare[:-1]))[: len(rare)])
            offsets = pa.array(np.searchsorted(text[opens], np.arange(len(starts))).astype("i4"))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(v)) for v in (rare[opens].view("i8"), np.diff(np.append(opens, len(rare))))]
            columns = [np.arange(row, row + len(starts) - 1), batch.column("doc_id"), np.diff(starts),
                       np.add.reduceat(known.astype("i8"), starts[:-1]), np.add.reduceat(exact, starts[:-1]), score]
            row += batch.num_rows
            yield pa.RecordBatch.from_arrays([*[c if isinstance(c, pa.Array) else pa.array(c) for c in columns], *lists],
                                             [c.split()[0] for c in SCORED.split(", ")])

    return run


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a tenth of them, by the CRC-32 of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document scored by a model of those that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    model = train_model(documents.where(~held_out(F.col("doc_id"))))
    return score_texts(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")
