"""Word operators over frames of text lines, batch or streaming.

A line frame has a ``value`` string column. Words come from splitting at
every single space, so tokens are raw and empty tokens count (see
``brook.functions.text.split_words``). Counts are named ``n``.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brook.functions.text import split_words, strip_non_alnum, unicode_words, utf8_text
from brook.operators.joins import without_matches
from brook.operators.ordering import global_rank
from brook.workspace import materialize

# Stop-word tables at most this long are broadcast to every task.
MAX_BROADCAST_STOP_WORDS = 500_000


def record_lines(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Broker records as text lines: ``value`` decoded as UTF-8, plus ``keep`` columns."""
    return records.select(*keep, utf8_text("value").alias("value"))


def explode_words(lines: DataFrame, keep: Sequence[str] = (), text: str = "value") -> DataFrame:
    """One row per word occurrence (``word``), carrying the ``keep`` columns."""
    return lines.select(*keep, F.explode(split_words(text)).alias("word"))


def explode_words_with_position(lines: DataFrame, keep: Sequence[str] = (), text: str = "value") -> DataFrame:
    """Like ``explode_words`` and adds ``position``, the 1-based index of the word in its line."""
    exploded = lines.select(*keep, F.posexplode(split_words(text)).alias("_pos", "word"))
    return exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias("position"), "word")


def word_counts(words: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """Occurrences of each word (``n``), per ``by`` group if given.

    Planned as a partial and a final hash aggregate, so frequent words are
    combined before the shuffle.
    """
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def stop_word_table(stop: DataFrame | Iterable[str], spark=None, column: str = "value") -> DataFrame:
    """Stop words as a one-column frame (``word``), verbatim, nulls and repeats removed."""
    if isinstance(stop, DataFrame):
        return stop.select(F.col(column).alias("word")).where(F.col("word").isNotNull()).distinct()
    words = sorted({w for w in stop if w is not None})
    return spark.createDataFrame([(w,) for w in words], "word string")


def drop_stop_words(words: DataFrame, stop: DataFrame | Iterable[str], column: str = "value") -> DataFrame:
    """Remove words equal to a stop word, matching exactly.

    ``stop`` is a frame (its ``column`` holds one word per row) or a list.
    The stop table is broadcast after its size is checked, and the anti join
    runs before any aggregation. Of a table too large for that, a filter is
    broadcast, and only words that may be stop words are shuffled.
    """
    table = stop_word_table(stop, words.sparkSession, column)
    return without_matches(words, table, "word", MAX_BROADCAST_STOP_WORDS)


def min_count(counts: DataFrame, threshold: int = 10) -> DataFrame:
    """Keep words counted at least ``threshold`` times."""
    return counts.where(F.col("n") >= threshold)


def frequency_order() -> list[Column]:
    """Most frequent first; ties by word in ascending UTF-8 byte order."""
    return [F.col("n").desc(), F.col("word").asc()]


def by_frequency(counts: DataFrame) -> DataFrame:
    """Every counted word with ``rank`` 1..N in frequency order, in rank order.

    ``global_rank`` leaves rows range-partitioned in rank order (partition i
    holds lower ranks than partition i+1), so sorting within partitions
    orders the whole frame without a second shuffle.
    """
    return global_rank(counts, frequency_order()).sortWithinPartitions("rank")


def top_k(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words with ``rank`` 1..k.

    ``orderBy`` directly followed by ``limit`` is planned as a per-partition
    top-k and one merge of at most k rows per partition, not a full sort.
    """
    top = counts.orderBy(*frequency_order()).limit(k)
    # At most k rows reach this window.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*frequency_order())))


def top_k_per_group(counts: DataFrame, group: Sequence[str], k: int) -> DataFrame:
    """The ``k`` most frequent words of each group with ``rank`` 1..k.

    A row-number filter over a window lets Spark insert a partial group limit
    before the shuffle, so a hot group sends at most k rows per input
    partition to its final task, not all of its words.
    """
    w = Window.partitionBy(*group).orderBy(*frequency_order())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def keywords(counts: DataFrame, document: str, k: int = 10) -> DataFrame:
    """The ``k`` words of each document with the highest n * ln(documents / documents with the word).

    ``counts`` has ``document``, ``word`` and ``n``, and is read three times.
    Scores are compared rounded to 9 decimals, ties by word; a word that every
    document has scores 0 and is left out.
    """
    documents = counts.select(document).distinct().count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files")).where(F.col("files") < documents)
    scored = counts.join(spread, "word").withColumn("score", F.col("n") * F.log(F.lit(documents) / F.col("files")))
    order = Window.partitionBy(document).orderBy(F.round("score", 9).desc(), F.col("word"))
    top = scored.where(F.round("score", 9) > 0).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.select(document, "rank", "word", "n", "files", "score")


def distinct_words(words: DataFrame, by: Sequence[str]) -> DataFrame:
    """Exact number of different words (``distinct_words``) per group.

    Deduplicating on (group, word) first spreads a hot group over all tasks.
    """
    return (
        words.select(*by, "word").distinct().groupBy(*by).agg(F.count(F.lit(1)).alias("distinct_words"))
    )


def approx_distinct_words(words: DataFrame, by: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """Estimated number of different words per group from a HyperLogLog++ sketch.

    The sketch is mergeable, so it aggregates partially before the shuffle
    and keeps a fixed-size state per group in a stream.
    """
    return words.groupBy(*by).agg(F.approx_count_distinct("word", rsd).alias("distinct_words"))


@F.arrow_udf(T.ArrayType(T.StringType()))
def nfkc_lower_all(lines: pa.Array) -> pa.Array:
    """``nfkc_lower`` of every token of each line; a token that occurs often is worked out once per batch."""
    tokens = lines.flatten().dictionary_encode()
    normal = pa.array([unicodedata.normalize("NFKC", t).lower() for t in tokens.dictionary.to_pylist()], pa.string())
    ends = pc.cumulative_sum(pc.fill_null(pc.list_value_length(lines), 0))
    offsets = pa.concat_arrays([pa.array([0], pa.int32()), ends.cast(pa.int32())])
    return pa.ListArray.from_arrays(offsets, normal.take(tokens.indices))


def normal_words(text: Column | str) -> Column:
    """The words of a line after Unicode, case and punctuation normalisation, in order; see ``normalized_word_counts``."""
    tokens = nfkc_lower_all(F.coalesce(unicode_words(text), F.array().cast("array<string>")))
    return F.filter(F.transform(tokens, strip_non_alnum), lambda word: word != "")


def phrases(lines: DataFrame, least: int = 10, text: str = "value") -> DataFrame:
    """Neighbouring words that stand together more often than by chance.

    Columns: ``first_word, second_word, n`` (times they stand together, at least
    ``least``), ``first_n`` and ``second_n`` (pairs with the same first or second
    word) and ``score``, the log-likelihood term n * ln(n * all pairs / (first_n *
    second_n)). Pairs are counted on every task before the shuffle.
    """
    words = lines.select(normal_words(text).alias("words")).where(F.size("words") > 1)
    pair = F.explode(F.arrays_zip(F.slice("words", 1, F.size("words") - 1).alias("first_word"), F.slice("words", 2, F.size("words") - 1).alias("second_word")))
    counts = materialize(words.select(pair.alias("p")).groupBy("p.first_word", "p.second_word").agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    by_first, by_second = (counts.groupBy(f"{c}_word").agg(F.sum("n").alias(f"{c}_n")) for c in ("first", "second"))
    frequent = counts.where(F.col("n") >= least).join(by_first, "first_word").join(by_second, "second_word")
    # Whole numbers of this size need more than 64 bits.
    together, apart = F.col("n").cast("decimal(19,0)") * F.lit(total).cast("decimal(19,0)"), F.col("first_n").cast("decimal(19,0)") * F.col("second_n").cast("decimal(19,0)")
    score = F.col("n") * F.log(together.cast("double") / apart.cast("double"))
    return frequent.where(together > apart).select("first_word", "second_word", "n", "first_n", "second_n", score.alias("score"))


@F.pandas_udf(T.StringType())
def nfkc_lower(tokens: pd.Series) -> pd.Series:
    """Unicode NFKC normal form, then default full lower-casing."""
    return tokens.map(lambda t: None if t is None else unicodedata.normalize("NFKC", t).lower())


def normalized_word_counts(lines: DataFrame, text: str = "value") -> DataFrame:
    """Word counts after Unicode, case and punctuation normalisation.

    Lines split at runs of Unicode white space; each token is put in NFKC
    form, lower-cased and stripped of leading and trailing characters that
    are neither letters nor digits; empty results are dropped. Raw tokens are
    counted first on the JVM, so the Python normaliser only sees each
    distinct raw token once per partition of the counted table.
    """
    raw = lines.select(F.explode(unicode_words(text)).alias("word"))
    raw_counts = word_counts(raw)
    normal = raw_counts.select(strip_non_alnum(nfkc_lower("word")).alias("word"), "n")
    return normal.where(F.col("word") != "").groupBy("word").agg(F.sum("n").alias("n"))
