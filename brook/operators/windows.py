"""Time-window counts over batch or streaming frames.

Windows are epoch-aligned and half-open; rows with a null time fall in none. A
sliding window puts each row in ``size / slide`` windows. A batch counts rows
once per slide and adds neighbouring slices up, so only counts are copied. A
stream may do the same with ``windows_of_slices`` on what it has stored; under a
watermark Spark expands the rows itself. With
``allow_lateness`` a stream keeps state only for windows the watermark has not
passed.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brook.functions.time import floor_time


def allow_lateness(df: DataFrame, time_col: str, delay: str = "5 seconds") -> DataFrame:
    """Set an event-time watermark: windows close ``delay`` after the latest time seen."""
    return df.withWatermark(time_col, delay)


def windowed_counts(
    df: DataFrame, time_col: str, keys: Sequence[str], size: str, slide: str | None = None
) -> DataFrame:
    """Rows per window and key: ``window_start``, ``window_end``, keys, ``n``."""
    if slide and not df.isStreaming and slide != size and pd.Timedelta(size) % pd.Timedelta(slide) == pd.Timedelta(0):
        slices = windowed_counts(df, time_col, keys, slide).withColumnRenamed("window_start", "slice")
        return windows_of_slices(slices, keys, size, slide)
    win = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    counts = df.groupBy(win.alias("window"), *keys).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *keys, "n"
    )


def windows_of_slices(slices: DataFrame, keys: Sequence[str], size: str, slide: str) -> DataFrame:
    """Sliding windows from counts per slide: ``slices`` has the start of each as ``slice``, keys and ``n``."""
    step, reach = pd.Timedelta(slide), pd.Timedelta(size)
    micros = F.unix_micros("slice")
    starts = F.array(*[F.timestamp_micros(micros - F.lit(i * (step // pd.Timedelta("1us")))) for i in range(reach // step)])
    placed = slices.select(F.explode(starts).alias("window_start"), *keys, "n")
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(reach // pd.Timedelta("1us")))
    counts = placed.groupBy("window_start", *keys).agg(F.sum("n").alias("n"))
    return counts.select("window_start", end.alias("window_end"), *keys, "n")


def windowed_word_counts(words: DataFrame, size: str = "10 seconds", slide: str = "5 seconds",
                         time_col: str = "timestamp") -> DataFrame:
    """Words per sliding arrival-time window: ``window_start``, ``window_end``, ``word``, ``n``.

    The slide may not exceed the size (Spark rejects it); equal values give
    tumbling windows.
    """
    return windowed_counts(words, time_col, ["word"], size, slide)


def windowed_event_counts(events: DataFrame, size: str = "2 seconds", slide: str = "1 second") -> DataFrame:
    """Events per name and sliding event-time window; events without a time fall in none."""
    timed = events.where(F.col("event_time").isNotNull())
    return windowed_counts(timed, "event_time", ["event_name"], size, slide)


def per_second_counts(df: DataFrame, time_col: str, keys: Sequence[str], out: str = "second") -> DataFrame:
    """Rows per whole UTC second of ``time_col`` and key."""
    timed = df.where(F.col(time_col).isNotNull())
    return timed.groupBy(floor_time(time_col, 1).alias(out), *keys).agg(F.count(F.lit(1)).alias("n"))


def by_window(counts: DataFrame, key: str) -> DataFrame:
    """Order a windowed result by window, then key."""
    return counts.orderBy("window_start", key)
