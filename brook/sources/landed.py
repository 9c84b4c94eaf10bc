"""Text files landed in a folder, held as rows of (path, content).

The same functions serve a table that lists landed files with their
content and a watched folder read with whole-file rows
(``brook.sources.text.text_stream(..., whole_files=True)``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brook.functions.text import file_lines, is_visible_file, line_count, word_count
from brook.operators.joins import bounded_broadcast
from brook.workspace import materialize

# Distinct file contents up to this many are broadcast when finding originals.
MAX_BROADCAST_FILES = 200_000


def visible_files(files: DataFrame) -> DataFrame:
    """Files whose names do not start with '.' or '_' (those are uploads in progress)."""
    return files.where(is_visible_file("path"))


def landed_lines(files: DataFrame) -> DataFrame:
    """One row per line of every visible file: ``path``, ``line_no`` (from 1), ``value``.

    Lines end at LF, CR LF or CR; a final terminator adds no line and an
    empty file has none. Copies of a file count separately.
    """
    exploded = visible_files(files).select("path", F.posexplode(file_lines("content")).alias("_pos", "value"))
    return exploded.select("path", (F.col("_pos") + 1).cast("int").alias("line_no"), "value")


def numbered_lines(lines: DataFrame) -> DataFrame:
    """``path``, ``line_no`` (from 1) and ``value`` of lines that several tasks read from one file.

    ``lines`` has ``path``, ``block`` and ``value`` as a scan gives them, the lines of
    a block in a row. Blocks are counted first; the running sum of the blocks
    before, plus a line's place in its own, is its number. Only counts are shuffled.
    """
    placed = lines.withColumn("at", F.monotonically_increasing_id())
    blocks = placed.groupBy("path", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    starts = materialize(blocks.select("path", "block", (F.coalesce(earlier, F.lit(0)) - F.col("first") + 1).alias("shift")))
    joined = placed.join(bounded_broadcast(starts, MAX_BROADCAST_FILES), ["path", "block"])
    return joined.select("path", (F.col("at") + F.col("shift")).cast("int").alias("line_no"), "value")


def file_stats(files: DataFrame) -> DataFrame:
    """Per visible file: lines, words, UTF-8 bytes and whether it uses CR LF.

    Computed from the content string without exploding it: a file's words
    are its spaces plus its lines.
    """
    visible = visible_files(files)
    lines = line_count("content")
    spaces = word_count("content") - 1
    return visible.select(
        "path",
        lines.cast("long").alias("lines"),
        (spaces + lines).cast("long").alias("words"),
        F.octet_length("content").cast("long").alias("bytes"),
        F.col("content").contains("\r\n").alias("crlf"),
    )


def repeated_files(files: DataFrame) -> DataFrame:
    """Visible, non-empty files whose content repeats an earlier file.

    Files are grouped by SHA-256 digest and byte length of their content.
    The original of a group is its earliest file by modified time, then
    path; one row per other file: ``path``, ``original_path``. Only digests
    and paths are shuffled, never contents, and the original is found by a
    partial aggregate, so a group with many copies is combined on every
    task.
    """
    # Contents are hashed once; the digests are written and every later step reads them.
    keyed = materialize(
        visible_files(files).where(F.col("content") != "").select(
            "path",
            "modified",
            F.sha2("content", 256).alias("_digest"),
            F.octet_length("content").alias("_bytes"),
        )
    )
    originals = keyed.groupBy("_digest", "_bytes").agg(
        F.min(F.struct("modified", "path")).alias("_first")
    )
    # A large file list joins by shuffle; adaptive execution splits a hot digest.
    joined = keyed.join(bounded_broadcast(originals, MAX_BROADCAST_FILES), ["_digest", "_bytes"])
    return joined.where(F.col("path") != F.col("_first.path")).select(
        "path", F.col("_first.path").alias("original_path")
    )
