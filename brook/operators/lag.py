"""Delivery-lag analytics over decoded events.

Lag is record time minus event time (``lag_us``, microseconds, signed). All
aggregates here are partial-then-final, so a hot event name or partition is
combined on every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brook.functions.time import floor_time

# Lag above which an event counts as late: the 5-second watermark delay.
LATE_US = 5_000_000

# Lag histogram buckets as (label, lower bound in microseconds); each bucket
# runs up to the next bound, and the first has no lower bound.
LAG_BUCKETS = [
    ("negative", None),
    ("0-200ms", 0),
    ("200ms-1s", 200_000),
    ("1-5s", 1_000_000),
    ("5-30s", 5_000_000),
    ("30s-5min", 30_000_000),
    ("5min+", 300_000_000),
]


def _late(late_us: int) -> Column:
    return F.col("lag_us") > late_us


def lag_stats(events: DataFrame, late_us: int = LATE_US) -> DataFrame:
    """Per event name with a known lag: count, min, max, mean and late count."""
    with_lag = events.where(F.col("lag_us").isNotNull())
    return with_lag.groupBy("event_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("lag_us").alias("min_lag_us"),
        F.max("lag_us").alias("max_lag_us"),
        F.avg("lag_us").alias("avg_lag_us"),
        F.count_if(_late(late_us)).alias("late"),
    )


def lag_percentiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 95th and 99th lag percentiles per event name.

    Uses Spark's mergeable quantile sketch; each result is a lag value of the
    group within 1/accuracy of the exact rank.
    """
    with_lag = events.where(F.col("lag_us").isNotNull())
    q = F.percentile_approx("lag_us", [0.5, 0.95, 0.99], accuracy)
    return with_lag.groupBy("event_name").agg(q.alias("_q")).select(
        "event_name",
        F.col("_q")[0].alias("p50_us"),
        F.col("_q")[1].alias("p95_us"),
        F.col("_q")[2].alias("p99_us"),
    )


def lag_by_partition(events: DataFrame, late_us: int = LATE_US) -> DataFrame:
    """Per topic partition: records, records with a lag, max lag, late count and late share."""
    agg = events.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("lag_us").alias("with_lag"),
        F.max("lag_us").alias("max_lag_us"),
        F.count_if(_late(late_us)).alias("late"),
    )
    return agg.withColumn(
        "late_share", F.when(F.col("with_lag") > 0, F.col("late") / F.col("with_lag"))
    )


def lag_bucket(lag: Column | str = "lag_us") -> Column:
    """Histogram label of a lag, per ``LAG_BUCKETS``; null for a null lag."""
    lag = F.col(lag) if isinstance(lag, str) else lag
    expr = F.when(lag.isNull(), F.lit(None).cast("string"))
    for (label, _), (_, upper) in zip(LAG_BUCKETS, LAG_BUCKETS[1:]):
        expr = expr.when(lag < upper, label)
    return expr.otherwise(LAG_BUCKETS[-1][0])


def lag_histogram(events: DataFrame) -> DataFrame:
    """Events per event name and lag bucket; null lags are left out."""
    bucketed = events.where(F.col("lag_us").isNotNull()).select("event_name", lag_bucket().alias("bucket"))
    return bucketed.groupBy("event_name", "bucket").agg(F.count(F.lit(1)).alias("n"))


def late_share_per_minute(events: DataFrame, late_us: int = LATE_US) -> DataFrame:
    """Per minute of record time: events with a lag, how many were late, and the share."""
    with_lag = events.where(F.col("lag_us").isNotNull())
    agg = with_lag.groupBy(floor_time("record_time", 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(_late(late_us)).alias("late")
    )
    return agg.withColumn("late_share", F.col("late") / F.col("events"))


def late_events(events: DataFrame, late_us: int = LATE_US) -> DataFrame:
    """Events whose lag exceeds ``late_us``."""
    return events.where(_late(late_us)).select(
        "topic", "partition", "offset", "event_name", "event_time", "record_time", "lag_us"
    )


def clock_skew(events: DataFrame, far_us: int = 60_000_000) -> DataFrame:
    """Per event name: events whose time is after their own record time, and by how much.

    ``ahead`` counts events stamped after they reached the broker (a
    producer clock running fast); ``far_ahead`` those more than ``far_us``
    ahead, which push an event-time watermark past everyone else's events.
    """
    with_lag = events.where(F.col("lag_us").isNotNull())
    return with_lag.groupBy("event_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("lag_us") < 0).alias("ahead"),
        F.count_if(F.col("lag_us") < -far_us).alias("far_ahead"),
        F.max(-F.col("lag_us")).alias("max_ahead_us"),
    )
