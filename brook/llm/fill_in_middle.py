"""Rearrange documents so that a model learns to fill in their middle, and put them back.

A document is a piece table: descriptors ``(buffer, start, end)`` over two
buffers that never change, one with the texts of a batch and one with the
marks. Cutting a text splits its descriptor, arranging it permutes descriptors,
and restoring it applies the inverse permutation. Bytes are copied once, when
the result is written; hashes read them where they lie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from brook.llm.frames import read_table, whole_texts
from brook.llm.words import in_blocks

#: Marks before the prefix, the suffix and the middle of a text.
MARKS = (b"<P>", b"<S>", b"<M>")
PREFIX, MIDDLE, SUFFIX = range(3)
MARK_OF = {PREFIX: 0, SUFFIX: 1, MIDDLE: 2}
#: Parts of a text in the order that each form writes them.
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
ARRANGED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"


class Piece(NamedTuple):
    """Bytes ``start`` to ``end`` of a buffer."""

    buffer: memoryview
    start: int
    end: int

    def view(self) -> memoryview:
        return self.buffer[self.start : self.end]

    def split(self, *places: int) -> list[Piece]:
        """The piece cut at ``places``, which count from the start of the buffer."""
        edges = [self.start, *places, self.end]
        return [Piece(self.buffer, a, b) for a, b in zip(edges, edges[1:], strict=False)]


MARK_PIECES = [Piece(memoryview(b"".join(MARKS)), 3 * i, 3 * i + 3) for i in range(3)]


def arrange(parts: list[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of ``form``, a mark before each."""
    return [piece for part in ORDERS[form] for piece in (MARK_PIECES[MARK_OF[part]], parts[part])]


def restore(output: bytes, form: str) -> list[Piece]:
    """Pieces of the original text, in its order, found in what ``arrange`` gave."""
    whole = Piece(memoryview(output), 0, len(output))
    if form not in ORDERS:
        return [whole]
    places, after = [], 0
    for part in ORDERS[form]:
        places.append(output.index(MARKS[MARK_OF[part]], after))
        after = places[-1] + 3
    found = dict(zip(ORDERS[form], whole.split(*places)[1:], strict=True))
    return [found[part]._replace(start=found[part].start + 3) for part in (PREFIX, MIDDLE, SUFFIX)]


def digest(pieces: list[Piece]) -> str:
    """SHA-256 of the pieces in a row."""
    sha = hashlib.sha256()
    for piece in pieces:
        sha.update(piece.view())
    return sha.hexdigest()


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers below 2**32 that depend on the seed and the id alone; a null id counts as empty."""
    raw = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(raw[i : i + 4], "big") for i in range(0, 16, 4)]


def rearrange_documents(documents: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Every whole text cut at two places into prefix, middle and suffix, with the middle moved to the end.

    Cuts and form depend on ``seed`` and ``doc_id`` alone, so a task that runs
    again gives the same rows. ``form`` is ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix, prefix, middle) for ``spm_percent`` of them, or ``plain`` for
    ``plain_percent`` of all. Columns: ``doc_id, n`` (code points), ``form,
    prefix_chars, middle_chars`` (null if plain), ``output, output_sha256``.

    A null or empty text stays plain and empty, and so does a text that holds a
    mark itself, since it could not be put back. Rows that repeat an id are cut
    alike, a null ``doc_id`` is kept, other columns are ignored, and an empty
    table gives no rows. A text of any length is one row; its bytes are copied
    once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_blocks(batches):
            texts = batch.column(1).cast(pa.large_string())
            _, offsets, data = texts.buffers()
            offsets = np.frombuffer(offsets, "<i8")[texts.offset : texts.offset + len(texts) + 1]
            buffer = memoryview(data or b"")
            raw = np.frombuffer(buffer, "u1")[offsets[0] : offsets[-1]]
            # Every byte but the second and later ones of a character starts a code point.
            starts = np.append(np.flatnonzero((raw & 0xC0) != 0x80) + offsets[0], offsets[-1])
            first = np.searchsorted(starts, offsets)
            marked = pc.match_substring_regex(texts, "|".join(m.decode() for m in MARKS)).to_pylist()
            rows = []
            for i, doc_id in enumerate(batch.column(0).to_pylist()):
                n = int(first[i + 1] - first[i])
                one, two, three, four = draws(seed, doc_id)
                whole = Piece(buffer, int(offsets[i]), int(offsets[i + 1]))
                form, cuts, pieces = "plain", (None, None), [whole]
                if n and not marked[i] and three % 100 < 100 - plain_percent:
                    form = "spm" if four % 100 < spm_percent else "psm"
                    low, high = sorted((one % (n + 1), two % (n + 1)))
                    cuts = low, high - low
                    pieces = arrange(whole.split(int(starts[first[i] + low]), int(starts[first[i] + high])), form)
                rows.append((doc_id, n, form, *cuts, b"".join(p.view() for p in pieces), digest(pieces)))
            yield _batch(rows, ARRANGED)

    return whole_texts(documents).mapInArrow(run, ARRANGED)


def restore_documents(arranged: DataFrame) -> DataFrame:
    """The original ``text`` of every row of ``rearrange_documents``, read from ``output`` and ``form`` alone.

    All columns but ``output`` stay; ``text`` and ``restored_sha256`` are added. A
    null ``output`` gives an empty text.
    """
    kept = [f for f in arranged.schema.fields if f.name not in ("output", "text", "restored_sha256")]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "text string", "restored_sha256 string"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_blocks(batches, "output"):
            outputs = pc.fill_null(batch.column("output"), "").cast(pa.binary()).to_pylist()
            back = [restore(o, f) for o, f in zip(outputs, batch.column("form").to_pylist(), strict=True)]
            texts = pa.array([b"".join(p.view() for p in pieces) for pieces in back], pa.binary()).cast(pa.string())
            columns = [batch.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays([*columns, texts, pa.array(map(digest, back), pa.string())],
                                             [*(f.name for f in kept), "text", "restored_sha256"])

    return arranged.mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [c.split() for c in schema.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string()}
    columns = [pa.array(column, pa.binary()).cast(pa.string()) if name == "output" else pa.array(column, kinds[kind])
               for (name, kind), column in zip(fields, zip(*rows, strict=True), strict=True)]
    return pa.RecordBatch.from_arrays(columns, [name for name, _ in fields])


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged and put back again, as hashes of both texts."""
    arranged = rearrange_documents(read_table(spark, data_dir, "documents"))
    return restore_documents(arranged).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"
    )
