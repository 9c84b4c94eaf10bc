"""Order-dependent operators that stay distributed when one key is hot.

Spark's window functions send every row of a ``partitionBy`` key to one task,
and a window without ``partitionBy`` sends the whole frame to one task. The
operators here avoid both:

* ``global_rank`` numbers rows 1..N in a total order using a range shuffle,
  per-partition positions and a tiny table of partition offsets.
* ``running_max`` gives each row the maximum of a value over all earlier rows
  of its key. It splits every key into order buckets sized from the data, runs
  the window per (key, bucket) and carries each bucket's maximum forward
  through a small per-bucket summary. "Previous event time", "latest start of
  a session" and "latest A at or before this B" are all running maxima.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brook.operators.joins import bounded_broadcast
from brook.workspace import materialize

# Rows a single order bucket of a key should hold at most, on average.
DEFAULT_BUCKET_ROWS = 500_000
# Buckets a hot key is cut into at most.
MOST_CUTS = 1000
# Largest helper table (partition offsets, bucket summaries) that is broadcast.
MAX_BROADCAST_ROWS = 500_000


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (no ties), so positions are unique. The
    frame is range-partitioned by ``order`` into a fixed number of partitions
    (fixed, so adaptive execution does not merge them), sorted within each
    partition and numbered locally; a table with one row per partition gives
    the offset to add. The partitioned frame is stored before it is read twice:
    range boundaries come from a sample and could differ the second time.
    """
    n = _partitions(df, partitions)
    ranged = materialize(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33))
    )
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: a size bound known before the query runs.
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_local") + 1)
        .drop("_pid", "_local", "_offset")
    )


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where a null key matches a null key."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def add_order_buckets(
    df: DataFrame, keys: Sequence[str], order_col: str, target_rows: int = DEFAULT_BUCKET_ROWS
) -> tuple[DataFrame, int | None]:
    """Add ``_bucket``: a slice of ``order_col`` within each key of about ``target_rows`` rows.

    A hot key is cut at approximate quantiles of its own values, so outliers
    do not widen any slice; other keys have one bucket. Buckets are monotone
    in ``order_col``, which must be numeric, and equal values share one.

    Also returns an upper bound on the number of (key, bucket) pairs (None
    when there are too many hot keys to broadcast their cuts). The bound is 0
    when no key exceeds ``target_rows``: then nothing needs carrying between
    buckets.
    """
    hot = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > target_rows)
    sizes = hot.agg(F.count(F.lit(1)).alias("k"), F.max("_rows").alias("largest")).first()
    if not sizes["k"]:
        return df.withColumn("_bucket", F.lit(0).cast("long")), 0
    small = sizes["k"] <= MAX_BROADCAST_ROWS // MOST_CUTS
    pieces = min(MOST_CUTS, -(-sizes["largest"] // target_rows))
    shares = F.array(*[F.lit(i / pieces) for i in range(1, pieces)])
    rows_of_hot = _null_safe_join(df, F.broadcast(hot) if small else hot, keys)
    cuts = rows_of_hot.groupBy(*keys).agg(F.percentile_approx(order_col, shares, F.lit(10 * MOST_CUTS)).alias("_cuts"))
    joined = _null_safe_join(df, F.broadcast(cuts) if small else cuts, keys, "left")
    at = F.size(F.filter("_cuts", lambda c: c < F.col(order_col)))
    bucketed = joined.withColumn("_bucket", F.when(F.col("_cuts").isNull(), 0).otherwise(at).cast("long")).drop("_cuts")
    return bucketed, None


def prefix_max_in_buckets(
    b: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value: Column,
    out: str,
    inclusive: bool = True,
    tie_order: Sequence[Column] = (),
    bucket_bound: int | None = None,
) -> DataFrame:
    """``running_max`` over a frame that already has ``_bucket`` (see ``add_order_buckets``).

    Several passes over one bucketed frame share its partitioning: each
    pass is a window over (key, bucket) plus a broadcast of the per-bucket
    carry, which keeps the rows where they are. ``bucket_bound`` is the
    bound ``add_order_buckets`` returned; without it the carry is counted
    before it is broadcast.
    """
    b = b.withColumn("_v", value)
    frame_end = Window.currentRow if inclusive else -1
    w = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(F.col(order_col), *tie_order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    local = b.withColumn("_local_max", F.max("_v").over(w))
    if bucket_bound == 0:
        # One bucket per key: there is nothing before the first bucket to carry.
        return local.withColumnRenamed("_local_max", out).drop("_v")
    summary = b.groupBy(*keys, "_bucket").agg(F.max("_v").alias("_bucket_max"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, "_bucket", F.max("_bucket_max").over(earlier).alias("_carry"))
    if bucket_bound is not None and bucket_bound <= MAX_BROADCAST_ROWS:
        carry = F.broadcast(carry)
    else:
        carry = bounded_broadcast(carry, MAX_BROADCAST_ROWS)
    joined = _null_safe_join(local, carry, [*keys, "_bucket"], "left")
    return joined.withColumn(out, F.greatest("_local_max", "_carry")).drop("_v", "_local_max", "_carry")


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value: Column,
    out: str,
    inclusive: bool = True,
    tie_order: Sequence[Column] = (),
    target_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Add ``out``: max of ``value`` over rows of the same key up to this one in order.

    Rows are ordered by ``order_col`` then ``tie_order``. With ``inclusive``
    the row itself counts; otherwise only rows before it. Keys may be null (a
    null key is one group). The result is null when no row qualifies.
    """
    b, bound = add_order_buckets(df, keys, order_col, target_rows)
    return prefix_max_in_buckets(b, keys, order_col, value, out, inclusive, tie_order, bound).drop("_bucket")
