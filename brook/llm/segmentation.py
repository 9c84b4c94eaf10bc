"""Sampled SentencePiece segmentations without replacement, and their decoding."""

from __future__ import annotations

import heapq
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.llm.frames import read_table, whole_texts
from brook.llm.words import WORD_BASES, RangeHash, in_blocks, mix

SPACE = "▁"
LETTER = r"\p{L}\p{M}"
#: Ways to cut a text into chunks, the finest first: blanks with the letters or other characters after them, or with all of these.
CUTS = (rf"{SPACE}*(?:[{LETTER}]+|[^{SPACE}{LETTER}]+|$)", rf"{SPACE}*(?:[^{SPACE}]+|$)")
#: A word with the blanks before it; what is left of a text at its end may be blanks alone.
WORD = re.compile(rf"{SPACE}*[^{SPACE}]+|{SPACE}+$")
#: Lattice nodes that a worker remembers.
REMEMBERED_NODES = 3_000_000
#: Chance of all other steps at a place under which there are none, but for rounding.
LEAST_CHANCE = 1e-13
#: Bits of a hash below those that pieces are looked up by.
SHIFT = np.uint64(43)
#: Step from one random key to the next.
NEXT = np.uint64(WORD_BASES[0])
SCHEMA = "doc_id long, sample int, token_ids binary, log_probability double, inclusion double"


class Lattices:
    """Segmentation lattices of chunks of text, kept as one table of steps.

    A text's lattice is that of its chunks in a row, since it is cut only where
    no piece of the model reaches across. A node is a place in a chunk. Each step from it is a piece, with the probability
    that a random segmentation takes it once it has come there.
    """

    def __init__(self, model_file: str, sharpness: float):
        import regex
        import sentencepiece

        self.model = model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        usable = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.cut = next(cut for cut in map(regex.compile, CUTS) if all(cut.fullmatch(model.id_to_piece(i)) for i in usable))
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in range(size) if model.is_byte(i)}
        # Merge order is frequency order; by Zipf's law, the piece at rank r is about 1/r as frequent.
        self.weight = np.zeros(size)
        self.weight[sorted(usable, key=lambda i: (-model.get_score(i), i))] = -sharpness * np.log(np.arange(3, len(usable) + 3))
        self.least = self.weight[list(self.bytes.values())] = -2 * sharpness * float(np.log(size))
        #: Every beginning of a piece, by hash: the piece's id if it is a whole one, else -1.
        beginnings = {piece[:n]: -1 for piece in map(model.id_to_piece, usable) for n in range(1, len(piece) + 1)}
        beginnings |= {model.id_to_piece(i): i for i in usable}
        end = np.cumsum([len(b) for b in beginnings])
        hashes = RangeHash(_codes("".join(beginnings)), WORD_BASES[0])(np.append(0, end[:-1]), end)
        order = np.argsort(hashes)
        self.hashes, self.pieces = np.append(hashes[order], ~np.uint64(0)), np.append(np.array(list(beginnings.values()))[order], -1)
        #: Where the hashes with the same upper bits begin, and the most that share them.
        upper = (hashes[order] >> SHIFT).astype("i8")
        self.begin = np.searchsorted(upper, np.arange(1 << (64 - int(SHIFT))))
        self.crowd = int(np.bincount(upper).max())
        written = {i: bytes([b]) for b, i in self.bytes.items()}
        self.written = pa.array([written.get(i, b"" if model.is_control(i) else model.id_to_piece(i).encode()) for i in range(size)], pa.binary())
        self.clear()

    def normalized(self, text: str) -> str:
        """A text after the model's normaliser."""
        return self.model.normalize(text).replace(" ", SPACE)

    def starts_of(self, texts: list[str]) -> list[np.ndarray]:
        """The first node of every chunk of each normalised text, whose lattices are built if they are new.

        Most words come again and again, so only new ones are cut into chunks.
        """
        known, words = len(self.words), [_words_of(text) for text in texts]
        size = np.fromiter(map(len, words), "i8", len(words))
        word = np.fromiter(map(self.words.__getitem__, chain.from_iterable(words)), "i4", int(size.sum()))
        if len(self.words) > known:
            new = [[c for c in self.cut.findall(w) if c] for w in islice(reversed(self.words), len(self.words) - known)][::-1]
            self.add(set().union(*new))
            nodes = np.array([self.chunks[c] for chunks in new for c in chunks], "i4")
            self.upto_word = np.append(self.upto_word, self.upto_word[-1] + np.cumsum([len(chunks) for chunks in new]))
            self.starts = np.append(self.starts, nodes)
        begin = self.upto_word[word]
        n = self.upto_word[word + 1] - begin
        end = np.cumsum(n)
        nodes = self.starts[np.repeat(begin - end + n, n) + np.arange(end[-1] if len(end) else 0)]
        return np.split(nodes, np.append(0, end)[np.cumsum(size)[:-1]])

    def ids_of(self, steps: list[np.ndarray]) -> pa.ListArray:
        """Piece ids of each row of steps; characters outside the vocabulary are written as their bytes."""
        ids = self.ids[np.concatenate([*steps, np.zeros(0, "i4")])]
        end = np.cumsum([0, *map(len, steps)])
        other = np.flatnonzero(ids < 0)
        if len(other):
            unknown = self.model.unk_id()
            written = [[self.bytes.get(b, unknown) for b in chr(-1 - i).encode()] for i in ids[other].tolist()]
            size = np.ones(len(ids), "i8")
            size[other] = [len(w) for w in written]
            upto = np.append(0, np.cumsum(size))
            ids, end = np.repeat(ids, size), upto[end]
            ids[ids < 0] = [i for each in written for i in each]
        return pa.ListArray.from_arrays(pa.array(end, pa.int32()), pa.array(ids, pa.int32()))

    def texts_of(self, ids: pa.ListArray) -> pa.Array:
        """The normalised text, as UTF-8, that each row of ``ids`` stands for."""
        pieces = self.written.take(ids.values)
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, pieces), b"")

    def clear(self) -> None:
        #: By word, its number; by number, where its chunks end in ``starts``, which holds their first nodes.
        self.words: dict[str, int] = defaultdict(count().__next__)
        self.upto_word, self.starts = np.zeros(1, "i8"), np.zeros(0, "i4")
        self.chunks: dict[str, int] = {}
        self.nodes = self.size = 0
        #: By node, its first step; by step, the piece, the next node (-1: end of chunk), its chance, the running sum, and its node.
        self.first = np.zeros(1, "i4")
        self.ids, self.to, self.chance, self.upto, self.node = (np.zeros(0, kind) for kind in ("i4", "i4", "f8", "f8", "i4"))

    def _pieces_in(self, codes: np.ndarray, left: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """By length from 1, the places and ids of the pieces in ``codes`` that are no longer than what is ``left`` there."""
        hashed, at, found = RangeHash(codes, WORD_BASES[0]), np.arange(len(codes)), []
        while len(at):
            value = hashed(at, at + len(found) + 1)
            entry = self.begin[(value >> SHIFT).astype("i8")]
            for _ in range(self.crowd - 1):
                entry += self.hashes[entry] < value
            known = self.hashes[entry] == value
            at, ids = at[known], self.pieces[entry[known]]
            found.append((at[ids >= 0], ids[ids >= 0]))
            at = at[left[at] > len(found)]
        # Characters outside the vocabulary are steps too, written as their bytes.
        alone = np.ones(len(codes), bool)
        alone[found[0][0]] = False
        alone = np.flatnonzero(alone)
        code = codes[alone].astype("i8") - 1
        single = np.array([self.bytes.get(i, -1 - i) for i in range(128)])
        ids = np.where(code < 128, single[np.minimum(code, 127)], -1 - code)
        found[0] = np.append(found[0][0], alone), np.append(found[0][1], ids)
        return found

    def add(self, chunks: set[str]) -> None:
        """Build the lattices of all new chunks at once."""
        new = [c for c in chunks if c not in self.chunks]
        if not new:
            return
        size = np.array([len(c) for c in new])
        last = np.cumsum(size)
        codes = _codes("".join(new))
        left = np.repeat(last, size) - np.arange(len(codes))
        # Nodes are numbered by what is left of their chunk, so that each follows those it leads to.
        node = np.empty(len(codes) + 1, "i8")
        node[np.argsort(left.astype("u2") if size.max() < 1 << 16 else left, kind="stable")] = np.arange(len(codes))
        self.chunks.update(zip(new, (self.nodes + node[last - size]).tolist(), strict=True))

        found = self._pieces_in(codes, left)
        count = np.zeros(len(codes), "i8")
        for at, _ in found:
            count[node[at]] += 1
        first = np.append(0, np.cumsum(count))
        free, ids, to = first[:-1].copy(), np.empty(first[-1], "i8"), np.empty(first[-1], "i8")
        for length, (at, pieces) in reversed(list(enumerate(found, 1))):  # the longest is mostly the likeliest
            place = free[node[at]]
            free[node[at]] += 1
            ids[place], to[place] = pieces, np.where(left[at] == length, -1, node[at + length])

        # Log weight of all ways from a node to the end of its chunk, where it is 0.
        weight = np.where(ids >= 0, self.weight[np.maximum(ids, 0)], self.least)
        mass, upto = np.zeros(len(codes) + 1), np.cumsum(np.bincount(left))
        for a, b in zip(upto[:-1].tolist(), upto[1:].tolist(), strict=True):
            low, high = first[a], first[b]
            weight[low:high] += mass[to[low:high]]
            mass[a:b] = np.logaddexp.reduceat(weight[low:high], first[a:b] - low)
        chance = np.exp(weight - np.repeat(mass[:-1], count))
        total = np.append(0.0, np.cumsum(chance))
        running = total[1:] - np.repeat(total[first[:-1]], count)
        running[first[1:] - 1] = np.inf
        to[to >= 0] += self.nodes
        self._append(first[1:] + self.size, ids, to, chance, running, np.repeat(np.arange(len(codes)) + self.nodes, count))

    def _append(self, first: np.ndarray, *steps: np.ndarray) -> None:
        """Put nodes and steps at the end of the tables, which grow by half when full."""

        def grown(table: np.ndarray, used: int, more: np.ndarray) -> np.ndarray:
            if used + len(more) > len(table):
                table = np.concatenate([table[:used], np.empty(max(used // 2, 1 << 16) + len(more), table.dtype)])
            table[used : used + len(more)] = more
            return table

        self.first = grown(self.first, self.nodes + 1, first)
        self.ids, self.to, self.chance, self.upto, self.node = (
            grown(table, self.size, more) for table, more in zip((self.ids, self.to, self.chance, self.upto, self.node), steps, strict=True)
        )
        self.nodes += len(first)
        self.size += len(steps[0])

    def walk(self, nodes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A random way through each of the chunks that start at ``nodes``: all steps taken, and how many in each chunk.

        ``keys`` decide the draws, so a chunk's way does not depend on the others.
        """
        levels, chunk, count = [], np.arange(len(nodes)), np.zeros(len(nodes), "i8")
        while len(nodes):
            keys = mix(keys + NEXT)
            step, drawn = self.first[nodes], _uniform(keys)
            beyond = np.flatnonzero(drawn >= self.upto[step])
            while len(beyond):
                step[beyond] += 1
                beyond = beyond[drawn[beyond] >= self.upto[step[beyond]]]
            levels.append((chunk, step))
            count[chunk] += 1
            nodes = self.to[step]
            on = nodes >= 0
            chunk, nodes, keys = chunk[on], nodes[on], keys[on]
        taken, start = np.empty(int(count.sum()), "i4"), np.cumsum(count) - count
        for level, (chunk, step) in enumerate(levels):
            taken[start[chunk] + level] = step
        return taken, count


def _words_of(text: str) -> list[str]:
    """The words of a normalised text, each with the blanks before it."""
    if SPACE * 2 in text or "\0" in text or text.endswith(SPACE):
        return WORD.findall(text)
    return text.replace(SPACE, "\0" + SPACE).split("\0")


def _uniform(keys: np.ndarray) -> np.ndarray:
    """A number from 0 to 1 for each 64-bit key."""
    return (keys >> np.uint64(11)) * 2.0**-53


def _codes(text: str) -> np.ndarray:
    """Code points plus one."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype("u8") + np.uint64(1)


class Search:
    """The search for one text's segmentations whose log probability with Gumbel noise is largest, from the top down.

    These are a sample without replacement. A heap holds disjoint sets of
    segmentations, each with the largest sum in it, so that only sets with a
    result are opened. Such a set is: the same steps up to some place, and none
    of the excluded ones there.
    """

    def __init__(self, lattices: Lattices, nodes: np.ndarray, samples: int, seed: int):
        self.lattices, self.samples, self.key = lattices, samples, np.full(1, seed, "u8")
        self.nodes = nodes
        self.found: list[tuple[np.ndarray, float]] = []
        self.heap: list[tuple[float, int, np.ndarray, np.ndarray, int, list[int]]] = []
        #: Of the set that is being opened: its largest sum, the place where it differs and the steps excluded there.
        self.value, self.at, self.excluded = -float(np.log(self._exponential(1)[0])), 0, []
        #: The steps known of its best segmentation, and the chunk of each.
        self.steps = self.chunk = np.zeros(0, "i4")
        #: The nodes from which the rest is to be drawn, one for each of the last chunks.
        self.starts = self.nodes

    def keys(self, n: int) -> np.ndarray:
        """New keys for ``n`` random draws, to be mixed."""
        self.key = mix(self.key + NEXT)
        return self.key + np.arange(1, n + 1, dtype="u8") * NEXT

    def _uniform(self, n: int) -> np.ndarray:
        return _uniform(mix(self.keys(n)))

    def _exponential(self, n: int) -> np.ndarray:
        return -np.log(self._uniform(n) + 2.0**-54)

    def pop(self) -> None:
        """Turn to the set with the largest sum, and draw the step in which it differs."""
        value, _, steps, chunk, self.at, self.excluded = heapq.heappop(self.heap)
        first, to, here = self.lattices.first, self.lattices.to, int(chunk[self.at])
        node = self.lattices.node[steps[self.at]]
        ways = [w for w in range(first[node], first[node + 1]) if w not in self.excluded]
        upto = np.cumsum(self.lattices.chance[ways])
        way = ways[min(int(np.searchsorted(upto, upto[-1] * self._uniform(1)[0], "right")), len(ways) - 1)]
        self.value, self.steps, self.chunk = -value, np.append(steps[: self.at], np.int32(way)), chunk[: self.at + 1]
        self.starts = np.concatenate([to[way : way + 1][to[way : way + 1] >= 0], self.nodes[here + 1 :]])

    def complete(self, rest: np.ndarray, count: np.ndarray) -> None:
        """Record the segmentation that ends with ``rest``, and split what remains of its set by the place where it differs."""
        steps = np.concatenate([self.steps, rest])
        chunk = np.concatenate([self.chunk, np.repeat(np.arange(len(self.nodes) - len(count), len(self.nodes), dtype="i4"), count)])
        chance, at = self.lattices.chance[steps], self.at
        before = np.append(0.0, np.cumsum(np.log(chance)))
        self.found.append((steps, float(before[-1])))
        if at == len(steps):
            return
        excluded = self.lattices.chance[self.excluded].sum()
        if len(self.found) == self.samples:  # what remains is not opened, so one number bounds it
            left = np.array([1.0 - excluded - np.exp(before[-1] - before[at])])
        else:
            left = 1.0 - chance[at:]
            left[0] -= excluded
        possible = np.flatnonzero(left > LEAST_CHANCE)
        # Gumbel numbers with the sets' log masses, each conditioned to lie below the sum of the whole set.
        mass = before[at + possible] + np.log(left[possible])
        values = mass - np.log(np.exp(np.minimum(mass - self.value, 700)) + self._exponential(len(mass)))
        # No more sets than this can be opened or bound the others.
        best = np.argpartition(-values, self.samples)[: self.samples + 1] if len(values) > self.samples + 1 else range(len(values))
        for i in best:
            place = at + int(possible[i])
            gone = [*(self.excluded if place == at else []), int(steps[place])]
            heapq.heappush(self.heap, (-float(values[i]), len(self.found) * (1 << 40) + place, steps, chunk, place, gone))

    def results(self) -> list[tuple[np.ndarray, float, float]]:
        # A segmentation is in the sample if its sum exceeds the largest one left out.
        bound = -self.heap[0][0] if self.heap else -np.inf
        return [(steps, logp, float(-np.expm1(-np.exp(min(logp - bound, 700.0))))) for steps, logp in self.found]


def sample_segmentations(lattices: Lattices, texts: list[np.ndarray], samples: int, seeds: list[int]) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text, given as the first nodes of its chunks, up to ``samples`` different segmentations: steps taken, log probability and inclusion score.

    The texts' searches advance
    together, one segmentation at a time, since random ways through many chunks
    are drawn faster at once; a text's results depend on its seed alone.
    """
    searches = [Search(lattices, nodes, samples, seed) for nodes, seed in zip(texts, seeds, strict=True)]
    active = searches
    for n in range(samples if searches else 0):
        if n:
            active = [s for s in active if s.heap]
            for search in active:
                search.pop()
        if not active:
            break
        steps, count = lattices.walk(np.concatenate([s.starts for s in active]), np.concatenate([s.keys(len(s.starts)) for s in active]))
        cut = np.cumsum([len(s.starts) for s in active])
        upto = np.append(0, np.cumsum(count))
        for search, a, b in zip(active, [0, *cut[:-1].tolist()], cut.tolist(), strict=True):
            search.complete(steps[upto[a] : upto[b]], count[a:b])
    return [s.results() for s in searches]


@lru_cache(maxsize=2)
def load_lattices(model_file: str, sharpness: float) -> Lattices:
    return Lattices(model_file, sharpness)


def encode_samples(documents: DataFrame, model_file: str, samples: int = 2, sharpness: float = 1.0, decode: bool = False) -> DataFrame:
    """Different segmentations of every whole text, sampled without replacement.

    Columns: ``doc_id``, ``sample`` (from 1, in the order drawn), ``token_ids``
    (unsigned little-endian 32-bit numbers), ``log_probability`` and
    ``inclusion``, the chance that the sample holds this segmentation given the
    threshold that was met, for weighting. With ``decode``, the ids are decoded
    too, and ``restored`` tells whether that gives the normalised text again.
    ``sharpness`` above 1 prefers frequent pieces more. The same id and text always give the same samples.

    The model's normaliser is applied first. Texts with fewer segmentations
    give all they have; a null or empty text gives one without tokens. Repeated
    rows and a null ``doc_id`` are kept, other columns are ignored, and an empty
    table gives no rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = load_lattices(model_file, sharpness)
        for batch in batches:
            for part in in_blocks(iter([batch])):
                if lattices.nodes > REMEMBERED_NODES:
                    lattices.clear()
                texts = [lattices.normalized(t) for t in part.column("text").to_pylist()]
                seeds = [seed & (2**64 - 1) for seed in part.column("seed").to_pylist()]
                sampled = sample_segmentations(lattices, lattices.starts_of(texts), samples, seeds)
                steps, *scores = zip(*chain.from_iterable(sampled), strict=True)
                ids = lattices.ids_of(steps)
                text = pa.array(np.repeat(np.arange(len(texts)), [len(found) for found in sampled]))
                columns = [
                    part.column("doc_id").take(text),
                    pa.array([n for found in sampled for n in range(1, len(found) + 1)], pa.int32()),
                    pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.array(ids.offsets.to_numpy() * 4).buffers()[1], ids.values.buffers()[1]]),
                    *(pa.array(score, pa.float64()) for score in scores),
                ]
                if decode:
                    columns.append(pc.equal(lattices.texts_of(ids), pa.array([t.encode() for t in texts], pa.binary()).take(text)))
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in schema.split(", ")])

    schema = SCHEMA + ", restored boolean" * decode
    seeded = whole_texts(documents).withColumn("seed", F.xxhash64("doc_id", F.length("text")))
    return seeded.mapInArrow(encode, schema)


def decode_tokens(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``text``, decoded from the ``token_ids`` of each row; null ids give null."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_lattices(model_file, 1.0).model
        for batch in batches:
            ids = (None if b is None else np.frombuffer(b, "<u4").tolist() for b in batch.column("token_ids").to_pylist())
            texts = pa.array([None if i is None else model.decode(i) for i in ids], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "text"])

    plain = encoded.drop("text")
    fields = ", ".join(f"`{name}` {kind}" for name, kind in plain.dtypes)
    return plain.mapInArrow(decode, f"{fields}, text string")


def document_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two sampled segmentations of every document, and whether each decodes to its normalised text."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_samples(read_table(spark, data_dir, "documents"), model_file, decode=True)
