"""Batch jobs over text: landed files, socket lines and chat-topic records.

Each job takes a SparkSession and the folder holding the input tables and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.functions.text import utf8_text
from brook.functions.time import floor_time
from brook.operators import words as W
from brook.sources.landed import file_stats, landed_lines, repeated_files
from brook.sources.tables import read_table
from brook.sources.text import text_scan
from brook.workspace import materialize


def _landed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.explode_words(landed_lines(read_table(spark, data_dir, "landed_files")))


def _chat_lines(spark: SparkSession, data_dir: str, keep=("topic",)) -> DataFrame:
    return W.record_lines(read_table(spark, data_dir, "sentence_records"), keep=keep)


def word_counts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word over all lines of the landed text files."""
    return W.word_counts(_landed_words(spark, data_dir))


def words_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of the landed files ranked from most to least frequent, in rank order."""
    return W.by_frequency(word_counts_batch(spark, data_dir)).select("word", "n", "rank")


def popular_words(lines: DataFrame, stop: DataFrame, threshold: int = 10, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words seen at least ``threshold`` times, stop words removed.

    Stop words are removed before counting, so they are never shuffled.
    """
    kept = W.drop_stop_words(W.explode_words(lines), stop)
    return W.top_k(W.min_count(W.word_counts(kept), threshold), k).select("word", "n", F.col("rank").cast("int"))


def popular_words_in_folder(
    spark: SparkSession, folder: str, stop_file: str, threshold: int = 10, k: int = 20
) -> DataFrame:
    """``popular_words`` over the text files of ``folder`` (searched recursively) and a stop-word file."""
    return popular_words(text_scan(spark, folder, recursive=True), text_scan(spark, stop_file), threshold, k)


def popular_landed_words(spark: SparkSession, data_dir: str, threshold: int = 10, k: int = 20) -> DataFrame:
    """``popular_words`` over the landed-files table and the stop-word table."""
    lines = landed_lines(read_table(spark, data_dir, "landed_files"))
    return popular_words(lines, read_table(spark, data_dir, "stop_words"), threshold, k)


def landed_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every visible landed file with its path and 1-based line number."""
    return landed_lines(read_table(spark, data_dir, "landed_files"))


def landed_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, words, bytes and CR LF use of each visible landed file."""
    return file_stats(read_table(spark, data_dir, "landed_files"))


def landed_file_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files whose content repeats an earlier landed file, with that original."""
    return repeated_files(read_table(spark, data_dir, "landed_files"))


def file_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per visible landed file, the ``k`` words that best set it apart from the other files."""
    words = W.explode_words(landed_lines(read_table(spark, data_dir, "landed_files")), keep=["path"])
    return W.keywords(materialize(W.word_counts(words, by=["path"])), "path", k)


def explode_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Socket lines as one row per word, carrying the line's arrival time."""
    return W.explode_words(read_table(spark, data_dir, "socket_lines"), keep=["timestamp"])


def word_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per socket word: the earliest arrival of a line holding it and its occurrences."""
    words = W.explode_words(read_table(spark, data_dir, "socket_lines"), keep=["timestamp"])
    return words.groupBy("word").agg(F.min("timestamp").alias("first_seen"), F.count(F.lit(1)).alias("n"))


def top_words_per_window(spark: SparkSession, data_dir: str, k: int = 10, seconds: int = 60) -> DataFrame:
    """The ``k`` most frequent socket words of each tumbling arrival window."""
    words = W.explode_words(read_table(spark, data_dir, "socket_lines"), keep=["timestamp"])
    counts = W.word_counts(words, by=[floor_time("timestamp", seconds).alias("window_start")])
    top = W.top_k_per_group(counts, ["window_start"], k)
    return top.select("window_start", F.col("rank").cast("int"), "word", "n")


def drop_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word occurrences of the chat records with stop words removed, keyed by record and position."""
    lines = _chat_lines(spark, data_dir, keep=("topic", "partition", "offset"))
    words = W.explode_words_with_position(lines, keep=["topic", "partition", "offset"])
    return W.drop_stop_words(words, read_table(spark, data_dir, "stop_words")).select(
        "topic", "partition", "offset", "position", "word"
    )


def top_words_per_topic(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words of each chat topic."""
    counts = W.word_counts(W.explode_words(_chat_lines(spark, data_dir), keep=["topic"]), by=["topic"])
    top = W.top_k_per_group(counts, ["topic"], k)
    return top.select("topic", F.col("rank").cast("int"), "word", "n")


def distinct_words_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of different words per chat topic."""
    return W.distinct_words(W.explode_words(_chat_lines(spark, data_dir), keep=["topic"]), ["topic"])


def distinct_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of different words per chat topic (HyperLogLog++ sketch)."""
    return W.approx_distinct_words(W.explode_words(_chat_lines(spark, data_dir), keep=["topic"]), ["topic"])


def word_counts_per_kiosk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per kiosk client, from chat records that carry a key."""
    records = read_table(spark, data_dir, "sentence_records").where(F.col("key").isNotNull())
    lines = records.select(utf8_text("key").alias("kiosk"), utf8_text("value").alias("value"))
    return W.word_counts(W.explode_words(lines, keep=["kiosk"]), by=["kiosk"])


def normalized_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat word counts with Unicode, case and surrounding punctuation normalised away."""
    return W.normalized_word_counts(_chat_lines(spark, data_dir, keep=()))


def chat_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring words of the chat that stand together more often than by chance, and how strongly."""
    return W.phrases(_chat_lines(spark, data_dir, keep=()))


def chat_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over every chat record, as a batch."""
    return W.word_counts(W.explode_words(_chat_lines(spark, data_dir, keep=())))
