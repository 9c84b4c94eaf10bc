"""Joins whose strategy depends on a measured size."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of values, beside the number of rows, up to which a table is broadcast.
MAX_BROADCAST_BYTES = 200 << 20
# Bits of the filter that tells which rows may have a match: 8 MB in pieces of 4 KB.
FILTER_BITS = 1 << 26


def fits_broadcast(df: DataFrame, max_rows: int, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Whether a table has at most so many rows and bytes; reads ``max_rows`` rows and one more at most."""
    width = reduce(add, [F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) for c in df.columns])
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(width)).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows of a moderate size.

    The rows are measured first (one small job). A larger frame is returned
    unhinted, so Spark plans a shuffle join and adaptive execution can still
    pick a broadcast from runtime statistics. Streaming frames cannot be
    measured and are returned as they are.
    """
    return F.broadcast(df) if not df.isStreaming and fits_broadcast(df, max_rows) else df


def without_matches(rows: DataFrame, keys: DataFrame, column: str, max_rows: int) -> DataFrame:
    """Rows whose ``column`` equals no key; a null equals none.

    A small table of keys is broadcast. For a larger one, a filter of fixed size
    is: it has a bit for the hash of every key. Rows whose bit is missing stay
    without a join, and only the others are shuffled to the keys.
    """
    if keys.isStreaming or fits_broadcast(keys, max_rows):
        return rows.join(F.broadcast(keys) if not keys.isStreaming else keys, column, "left_anti")
    if rows.isStreaming:  # a stream would be read once for each part
        return rows.join(keys, column, "left_anti")
    place = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)) + 1
    bits = keys.select(F.bitmap_bucket_number(place).alias("_piece"), F.bitmap_bit_position(place).alias("_bit"))
    pieces = bits.groupBy("_piece").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    marked = rows.withColumns({"_piece": F.bitmap_bucket_number(place), "_bit": F.bitmap_bit_position(place)}).join(F.broadcast(pieces), "_piece", "left")
    byte = F.conv(F.hex(F.substring("_bits", (F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    maybe = F.coalesce(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1, F.lit(False))
    unmatched = marked.where(~maybe).select(*rows.columns)
    return unmatched.unionByName(marked.where(maybe).select(*rows.columns).join(keys, column, "left_anti"))
