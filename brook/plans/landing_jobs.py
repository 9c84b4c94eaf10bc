"""Jobs over a watched landing folder of text files.

The folder is read with Spark's file stream source: files are taken oldest
first by modification time, names starting with '.' or '_' (uploads in
progress) are skipped, and the checkpoint records which files were
committed, so a stopped query resumes with the next new file and never
reads a file twice. Sinks make every micro-batch appear exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.operators import words as W
from brook.sources.landed import numbered_lines
from brook.sources.text import text_stream
from brook.streaming.run import run_until_done, start
from brook.streaming.sinks import to_record_archive
from brook.streaming.tables import BatchTable

# Folders that the words of a search index are spread over.
INDEX_SHARDS = 64
LINES_TABLE = "path string, line_no int, value string"


def ingest_landed_lines(spark: SparkSession, folder: str, table: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> None:
    """Land every line of newly arrived files into ``table``: path, line_no and value.

    Runs until the files present now are committed, then stops; call it
    again after more files land. Many tasks may read one large file; each line
    still gets its number within the file.
    """
    lines = text_stream(spark, folder, max_files_per_trigger, recursive=True, max_bytes_per_trigger=max_bytes_per_trigger, places=True)
    lines = lines.withColumn("path", F.regexp_replace("path", "^file:", ""))
    landed = BatchTable(table, LINES_TABLE)
    run_until_done(start(lines, checkpoint, "append", available_now=True,
                         foreach_batch=lambda df, batch_id: landed.write(numbered_lines(df), batch_id)))


def read_landed_lines(spark: SparkSession, table: str) -> DataFrame:
    """The lines table written by ``ingest_landed_lines``."""
    return BatchTable(table, LINES_TABLE).read_all(spark)


def text_index(index: str) -> BatchTable:
    """The table of ``index_landed_text``: words lie in folders by their hash, in order within each file."""
    return BatchTable(index, "word string, path string, n long, lines array<int>, shard int", folders={"part": "shard"}, order=["word", "path"])


def _shard(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(INDEX_SHARDS))


def index_landed_text(spark: SparkSession, folder: str, index: str, checkpoint: str, max_bytes_per_trigger: int | None = None) -> None:
    """Add the words of newly arrived files to a search index: for each word and file, its count and line numbers.

    Words are normalised, so case, accents' form and punctuation around them play
    no part. Runs until the files present now are committed; a later run indexes
    only new ones. A large backlog goes in steps of ``max_bytes_per_trigger``.
    """
    lines = text_stream(spark, folder, recursive=True, max_bytes_per_trigger=max_bytes_per_trigger, places=True)
    lines = lines.withColumn("path", F.regexp_replace("path", "^file:", ""))
    table = text_index(index)

    def on_batch(df: DataFrame, batch_id: int) -> None:
        words = numbered_lines(df).select("path", "line_no", F.explode(W.normal_words("value")).alias("word"))
        # A line counts its own words first, so a file's list has each line once.
        per_line = words.groupBy("word", "path", "line_no").agg(F.count(F.lit(1)).alias("n"))
        found = per_line.groupBy("word", "path").agg(F.sum("n").alias("n"), F.sort_array(F.collect_list("line_no")).alias("lines"))
        table.write(found.withColumn("shard", _shard(F.col("word"))), batch_id)

    run_until_done(start(lines, checkpoint, "append", foreach_batch=on_batch, available_now=True))


def look_up(spark: SparkSession, index: str, word: str) -> DataFrame:
    """Files that hold ``word``, given as it is indexed (normalised), with its count and line numbers; reads one folder of the index."""
    shard = spark.range(1).select(_shard(F.lit(word))).first()[0]
    return text_index(index).read_all(spark, only={"part": shard}).where(F.col("word") == word).drop("shard")


def read_text_index(spark: SparkSession, index: str) -> DataFrame:
    """Every word and file of the index."""
    return text_index(index).read_all(spark).drop("shard")


def forward_lines(spark: SparkSession, folder: str, archive: str, checkpoint: str, topic: str = "lines.forwarded",
                  max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> None:
    """Publish every line of newly arrived files as an unkeyed record on ``topic``.

    Lines come from Spark's text reader (LF, CR LF or CR end a line). The
    records go to a record archive here; ``brook.streaming.sinks.to_kafka``
    publishes the same frame to a live broker. Runs until the files present
    now are committed.
    """
    lines = text_stream(spark, folder, max_files_per_trigger, recursive=True, max_bytes_per_trigger=max_bytes_per_trigger)
    run_until_done(to_record_archive(lines, archive, topic, checkpoint, value="value", available_now=True))


def read_forwarded(spark: SparkSession, archive: str) -> DataFrame:
    """Topic and text value of every record ``forward_lines`` published."""
    records = spark.read.parquet(archive)
    return records.select("topic", F.col("value").cast("string").alias("value"))
