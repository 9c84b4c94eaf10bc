"""Text line sources: files, watched folders and TCP sockets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

# Spark's file streams skip files much older than the newest one (7 days by
# default). A watched folder must forward every file, however late it lands.
ANY_FILE_AGE = "36500d"

# Input that one micro-batch takes at most, unless a job says otherwise. The first run
# over a large backlog then goes in steps, each with its own commit.
BATCH_BYTES = 1 << 40

LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def watched_files(spark: SparkSession, schema: T.StructType, max_files: int | None = None, max_bytes: int | None = None) -> DataStreamReader:
    """Reader of a watched folder that takes at most so many files, or bytes, in one micro-batch.

    A batch takes at least one file, whatever its size. Give one of the two
    limits; without either it is ``BATCH_BYTES``.
    """
    if max_files and max_bytes:
        raise ValueError("give max_files or max_bytes, not both")
    limit = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", max_bytes or BATCH_BYTES)
    return spark.readStream.schema(schema).option("maxFileAge", ANY_FILE_AGE).option(*limit)


def text_scan(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Lines of text files (``value``), one row per line.

    Lines end at LF, CR LF or CR. Names starting with '.' or '_' are skipped.
    """
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.text(path)


def text_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
    whole_files: bool = False,
    recursive: bool = False,
    max_bytes_per_trigger: int | None = None,
    places: bool = False,
) -> DataFrame:
    """Lines (or whole files) of each file that appears in a watched folder.

    Files are taken oldest first by modification time, each exactly once
    across restarts of a checkpointed query. With ``whole_files`` each row is
    one file's content and ``path`` names the file. With ``places`` each line comes
    with its ``path`` and the first byte of the ``block`` of the file it was read with.
    """
    reader = watched_files(spark, LINE_SCHEMA, max_files_per_trigger, max_bytes_per_trigger)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.text(folder, wholetext=whole_files)
    if whole_files:
        df = df.select(file_path().alias("path"), F.col("value").alias("content"))
    elif places:
        df = df.select(file_path().alias("path"), F.col("_metadata.file_block_start").alias("block"), "value")
    return df


def file_path() -> Column:
    """Path of the file a row was read from, as it is named; Spark gives it percent-encoded."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def socket_stream(spark: SparkSession, host: str, port: int, timestamps: bool = False) -> DataFrame:
    """Newline-delimited UTF-8 lines from a TCP endpoint (``value``).

    With ``timestamps`` each line also carries its arrival time
    (``timestamp``). The socket source reads through the driver and cannot
    replay after a failure, so use it for development only.
    """
    reader = spark.readStream.format("socket").option("host", host).option("port", port)
    if timestamps:
        reader = reader.option("includeTimestamp", "true")
    return reader.load()
