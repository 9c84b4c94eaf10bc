"""Mergeable frequency summaries for unbounded word streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def misra_gries_merge(summary: DataFrame, counts: DataFrame, capacity: int) -> DataFrame:
    """Merge exact ``counts`` (word, n) into a Misra-Gries ``summary`` of at most ``capacity`` words.

    Counts are added per word; then the (capacity+1)-th largest count is
    subtracted from every word and words left at zero or below are dropped.
    The result keeps at most ``capacity`` words, each estimate is at most
    the true count, and the total underestimate stays within
    N / (capacity + 1) for N occurrences seen so far (mergeable summaries,
    Agarwal et al., PODS 2012). Only the top ``capacity + 1`` counts are
    ranked, with a bounded per-partition top-k.
    """
    both = summary.select("word", "n").unionByName(counts.select("word", "n"))
    merged = both.groupBy("word").agg(F.sum("n").alias("n"))
    cut_rows = merged.orderBy(F.col("n").desc()).limit(capacity + 1).agg(
        F.count(F.lit(1)).alias("k"), F.min("n").alias("m")
    ).first()
    cut = cut_rows["m"] if cut_rows["k"] > capacity else 0
    return merged.select("word", (F.col("n") - F.lit(cut)).alias("n")).where(F.col("n") > 0)


def heavy_hitters(summary: DataFrame, total: int, share: float, capacity: int) -> DataFrame:
    """Words whose estimated count reaches ``share`` of ``total`` less the summary's error bound.

    Estimates undercount by at most total / (capacity + 1), so every word at
    or above ``share`` is reported, and no word below
    ``share - 1/(capacity+1)`` is.
    """
    threshold = total * (share - 1.0 / (capacity + 1))
    return summary.where(F.col("n") >= F.lit(threshold)).select("word", F.col("n").alias("n_est"))
