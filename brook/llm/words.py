"""Words of many texts at once, as numbers that numpy can work on.

Words are runs of anything but ASCII white space. Their names are 64-bit hashes
of their bytes, the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at a time.
BLOCK_BYTES = 1_000_000
#: Odd multipliers of the polynomial hashes over bytes and over words.
BYTE_BASE = 0xD6E8FEB86659FD93
WORD_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


class Words(NamedTuple):
    """``first[i]`` to ``first[i + 1]`` are the words of text ``i``; ``starts`` and ``ends`` are bytes of all texts in a row."""

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each number over all 64."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=8)
def _powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd ``base`` modulo 2**64, and their inverses."""
    up, down = np.full(count, base, "u8"), np.full(count, pow(base, -1, 1 << 64), "u8")
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class RangeHash:
    """Polynomial hash of any range of ``values`` in constant time; equal ranges have equal hashes wherever they stand."""

    def __init__(self, values: np.ndarray, base: int):
        size = 1 << max(len(values), 1).bit_length()
        up, self.down = _powers(base, size)
        self.sums = np.concatenate([np.zeros(1, "u8"), np.cumsum(values * up[: len(values)])])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def scan(texts: pa.Array) -> Words:
    """All words of a column of texts."""
    texts = pc.fill_null(texts, "")
    kind = "<i8" if pa.types.is_large_string(texts.type) else "<i4"
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype("i8")
    raw = np.frombuffer(data or b"", "u1")[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = np.concatenate([[False], ~WHITE[raw], [False]])
    cut = np.zeros(len(raw) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    names = np.empty(len(starts), "u8")
    at = 0
    while at < len(starts):  # in blocks, since every byte takes several numbers
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + (1 << 18))))
        low = starts[at]
        hashed = RangeHash(raw[low : ends[to - 1]].astype("u8") + np.uint64(1), BYTE_BASE)
        names[at:to] = hashed(starts[at:to] - low, ends[at:to] - low)
        at = to
    return Words(names, starts, ends, np.searchsorted(starts, offsets))


def in_blocks(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text; a longer text is alone in one."""
    for batch in batches:
        total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype("i8"))
        at = 0
        while at < batch.num_rows:
            had = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, had + size, "right")))
            yield batch.slice(at, to - at)
            at = to
