"""Pack tokenised documents into fixed windows by best-fit decreasing."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.llm.frames import read_table, whole_texts
from brook.llm.tokenizer import load_encoder
from brook.llm.words import in_blocks

SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
#: Tokens that a task gathers before it packs them: 4 MB of ids, some 500 windows.
BLOCK_TOKENS = 1_000_000
#: A window with more free tokens than this share of its size stays open for the next block.
LOOSE_SHARE = 1 / 64
#: Sequence numbers of one task start at its partition number shifted by so many bits.
TASK_BITS = 40


class OpenWindows:
    """Open windows in a segment tree indexed by remaining capacity.

    A leaf holds the windows with exactly that many free tokens; an inner node
    tells whether any leaf below it has one.
    """

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(size + 1)]

    def put(self, window: int, free: int) -> None:
        self.at[free].append(window)
        self._count(free, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return the window with the fewest free tokens that holds ``need``, with that number."""
        node = need + self.leaves
        while not self.tree[node]:
            while node & 1:  # a right child: nothing is left to its right below the parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.tree[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._count(free, -1)
        return self.at[free].pop(), free

    def _count(self, free: int, change: int) -> None:
        node = free + self.leaves
        while node:
            self.tree[node] += change
            node >>= 1


Piece = tuple[int | None, int, int, np.ndarray]  # document, start in it, its tokens in all, ids


def best_fit(pieces: list[Piece], size: int) -> tuple[list[list[Piece]], list[int]]:
    """Windows of at most ``size`` tokens, longest piece first into the tightest open one; and what each has free."""
    windows: list[list[Piece]] = []
    free: list[int] = []
    tree = OpenWindows(size)
    for piece in sorted(pieces, key=lambda p: -len(p[3])):
        need = len(piece[3])
        found = tree.take_tightest(need)
        if found is None:
            windows.append([])
            free.append(size)
            found = len(windows) - 1, size
        window, had = found
        windows[window].append(piece)
        free[window] = had - need
        if had > need:
            tree.put(window, had - need)
    return windows, free


def cut_exactly(pieces: list[Piece], size: int) -> Iterator[list[Piece]]:
    """Windows without padding: full ones, then powers of two; pieces are cut where a window ends."""
    left = sum(len(p[3]) for p in pieces)
    queue = iter(pieces)
    piece: Piece | None = None
    while left:
        room = size if left >= size else 1 << (left.bit_length() - 1)
        left -= room
        window = []
        while room:
            doc_id, start, total, ids = piece or next(queue)
            window.append((doc_id, start, total, ids[:room]))
            piece = (doc_id, start + room, total, ids[room:]) if len(ids) > room else None
            room -= len(window[-1][3])
        yield window


def _rows(windows: list[list[Piece]], first: int) -> pa.RecordBatch:
    columns: list[list] = [[] for _ in range(7)]
    for number, window in enumerate(windows, first):
        offset = 0
        for doc_id, start, total, ids in window:
            for column, value in zip(columns, (doc_id, start, len(ids), total, number, offset, ids.tobytes()), strict=True):
                column.append(value)
            offset += len(ids)
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns[:6]] + [pa.array(columns[6], pa.binary())], names)


def pack_documents(documents: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Token sequences of at most ``window`` tokens, one row per piece of a document.

    Every document is its token ids followed by ``end_id``. Its full windows
    become sequences of their own. What is left of each goes, longest first,
    into the open window with the least room that still holds it. Each task
    packs what it reads, in blocks of bounded size, so no text or id is
    shuffled; windows that a block leaves loosely filled are packed again with
    the next. Those that are loose at a task's end, or all of a block if none is
    tight, are cut into windows without padding, whose lengths are ``window`` or
    powers of two.

    Columns: ``doc_id``, ``start`` and ``length`` (the piece's place in its
    document), ``doc_tokens``, ``sequence_id``, ``offset`` (its place in the
    sequence) and ``token_ids`` (unsigned little-endian 32-bit numbers).

    A null or empty text gives one piece holding ``end_id`` alone. Repeated
    rows are packed once each, a null ``doc_id`` is kept, other columns are
    ignored, and an empty table gives no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer_file)
        number = TaskContext.get().partitionId() << TASK_BITS
        rest: list[Piece] = []
        full: list[list[Piece]] = []
        rest_tokens = full_tokens = 0
        for batch in in_blocks(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.array([*encode(text.as_py()), end_id], dtype="<u4")
                whole = len(ids) - len(ids) % window
                for start in range(0, whole, window):
                    full.append([(doc_id, start, len(ids), ids[start : start + window])])
                full_tokens += whole
                if whole < len(ids):
                    rest.append((doc_id, whole, len(ids), ids[whole:].copy()))
                    rest_tokens += len(ids) - whole
                if full_tokens >= BLOCK_TOKENS:
                    yield _rows(full, number)
                    number, full, full_tokens = number + len(full), [], 0
                if rest_tokens >= BLOCK_TOKENS:
                    windows, free = best_fit(rest, window)
                    tight = [w for w, f in zip(windows, free, strict=True) if f <= window * LOOSE_SHARE]
                    rest = [p for w, f in zip(windows, free, strict=True) if f > window * LOOSE_SHARE for p in w]
                    if not tight:
                        tight, rest = list(cut_exactly(rest, window)), []
                    rest_tokens = sum(len(p[3]) for p in rest)
                    yield _rows(tight, number)
                    number += len(tight)
        windows, free = best_fit(rest, window)
        full += [w for w, f in zip(windows, free, strict=True) if f <= window * LOOSE_SHARE]
        full += cut_exactly([p for w, f in zip(windows, free, strict=True) if f > window * LOOSE_SHARE for p in w], window)
        if full:
            yield _rows(full, number)

    return whole_texts(documents).mapInArrow(pack, SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into 2048-token sequences, each piece with the CRC-32 of its ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
