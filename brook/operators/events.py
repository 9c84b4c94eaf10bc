"""Operators over JSON events carried in broker records.

``decode_events`` turns the record envelope into flat event columns. The
other operators work on its output and accept batch or streaming frames
unless stated otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brook.functions.events import is_valid_event, lag_us, parse_event_time, parse_payload, serial
from brook.functions.text import utf8_text
from brook.operators.ordering import add_order_buckets, prefix_max_in_buckets, running_max

# Envelope fields that identify one record.
RECORD_KEY = ["topic", "partition", "offset"]
# Columns of a decoded event row.
EVENT_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "event_name",
    "event_time_text",
    "event_value",
    "event_time",
    "record_time",
    "lag_us",
]


def decode_events(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per record with the payload decoded; see ``EVENT_COLUMNS``.

    The value bytes are read as UTF-8 and parsed permissively, once per
    record, so a record that fails to parse still gives a row with null event
    fields. ``lag_us`` is record time minus event time in microseconds.
    ``keep`` names further record columns to carry along.
    """
    parsed = records.withColumn("payload_text", utf8_text("value")).select(
        *RECORD_KEY, *keep, F.col("timestamp").alias("record_time"), parse_payload("payload_text").alias("payload")
    )
    timed = parsed.withColumn("event_time", parse_event_time("payload.EventTime"))
    # Spark moves filters below computed columns and computes those again there, but not below a generator.
    fields = F.inline(F.array(F.struct("payload.EventName", "payload.EventTime", "payload.Value", "event_time")))
    decoded = timed.select(
        *RECORD_KEY, *keep, "record_time", fields.alias("event_name", "event_time_text", "event_value", "event_time")
    )
    return decoded.withColumn("lag_us", lag_us("record_time", "event_time")).select(*EVENT_COLUMNS, *keep)


def decode_payload(records: DataFrame, record_time: bool = False) -> DataFrame:
    """Record payloads as UTF-8 text (``value``), dropping the envelope.

    With ``record_time`` the record timestamp is kept as ``record_time``.
    """
    cols = [utf8_text("value").alias("value")]
    if record_time:
        cols.append(F.col("timestamp").alias("record_time"))
    return records.select(*cols)


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Promote the fields of struct ``column`` to top-level columns, keeping the others."""
    others = [c for c in df.columns if c != column]
    return df.select(*others, f"{column}.*")


def with_lag(events: DataFrame, record_time: str = "record_time", event_time: str = "event_time") -> DataFrame:
    """Add ``lag_us``: record time minus event time in microseconds, signed; null if either is null."""
    return events.withColumn("lag_us", lag_us(record_time, event_time))


def valid_events(events: DataFrame) -> DataFrame:
    """Events with a name, a parsed time and a digit-only value, plus ``serial``."""
    return events.where(is_valid_event("event_name", "event_time", "event_value")).withColumn(
        "serial", serial("event_value")
    )


def select_events(events: DataFrame, name: str) -> DataFrame:
    """Events whose name equals ``name`` exactly (case and spaces matter)."""
    return events.where(F.col("event_name") == F.lit(name))


def split_events(events: DataFrame, names: Sequence[str] = ("A", "B")) -> dict[str, DataFrame]:
    """One frame per event name."""
    return {name: select_events(events, name) for name in names}


def event_counts(events: DataFrame) -> DataFrame:
    """Records per event name (``n``); records that failed to parse count under null."""
    return events.groupBy("event_name").agg(F.count(F.lit(1)).alias("n"))


def distinct_records(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per (topic, partition, offset), keeping ``columns`` (default: all).

    Repeated captures of a record are verbatim copies, so every column
    derived from a record is equal across its copies and a plain
    ``distinct`` over the key and the kept columns removes them. That plans
    as a partial and a final hash aggregate on the key and shuffles only
    the kept columns.
    """
    keep = [c for c in (columns or df.columns) if c not in RECORD_KEY]
    return df.select(*RECORD_KEY, *keep).distinct()


def dedup_events(valid: DataFrame) -> DataFrame:
    """One row per (event_name, serial) over all copies of an event.

    ``event_time`` and ``first_record_time`` are the smallest among copies;
    ``copies`` counts every record, repeated captures included.
    """
    return valid.groupBy("event_name", "serial").agg(
        F.min("event_time").alias("event_time"),
        F.min("record_time").alias("first_record_time"),
        F.count(F.lit(1)).alias("copies"),
    )


def latest_per_name(valid: DataFrame) -> DataFrame:
    """Per event name, the highest serial with its smallest event and record times."""
    best = valid.groupBy("event_name", "serial").agg(
        F.min("event_time").alias("event_time"), F.min("record_time").alias("record_time")
    )
    top = best.groupBy("event_name").agg(F.max_by(F.struct("serial", "event_time", "record_time"), "serial").alias("t"))
    return top.select("event_name", "t.serial", "t.event_time", "t.record_time")


def serial_gaps(valid: DataFrame) -> DataFrame:
    """Runs of serials never received between consecutive received serials of a name."""
    serials = valid.select("event_name", "serial").distinct()
    with_prev = running_max(serials, ["event_name"], "serial", F.col("serial"), "after_serial", inclusive=False)
    return with_prev.where(F.col("serial") - F.col("after_serial") > 1).select(
        "event_name",
        "after_serial",
        F.col("serial").alias("before_serial"),
        (F.col("serial") - F.col("after_serial") - 1).alias("missing"),
    )


def event_time_gaps(valid: DataFrame, silence_us: int = 5_000_000) -> DataFrame:
    """Silences longer than ``silence_us`` between consecutive event times of a name."""
    times = valid.select("event_name", F.unix_micros("event_time").alias("t_us")).distinct()
    with_prev = running_max(times, ["event_name"], "t_us", F.col("t_us"), "prev_us", inclusive=False)
    gaps = with_prev.where(F.col("t_us") - F.col("prev_us") > silence_us)
    return gaps.select(
        "event_name",
        F.timestamp_micros("prev_us").alias("gap_start"),
        F.timestamp_micros("t_us").alias("gap_end"),
        (F.col("t_us") - F.col("prev_us")).alias("gap_us"),
    )


def event_sessions(events: DataFrame, gap_us: int = 5_000_000) -> DataFrame:
    """Sessions of each event name: runs of events less than ``gap_us`` apart.

    A new session starts where the previous event of the name is at least
    ``gap_us`` earlier. ``session_end`` is the last event time plus the gap.
    Every event counts, repeats included; a null name is one group.
    """
    timed = events.where(F.col("event_time").isNotNull()).select(
        "event_name", F.unix_micros("event_time").alias("t_us")
    )
    keys = ["event_name"]
    b, bound = add_order_buckets(timed, keys, "t_us")
    with_prev = prefix_max_in_buckets(b, keys, "t_us", F.col("t_us"), "prev_us", inclusive=False, bucket_bound=bound)
    starts = with_prev.withColumn(
        "is_start", F.col("prev_us").isNull() | (F.col("t_us") - F.col("prev_us") >= gap_us)
    )
    # Every row of a session shares the latest start at or before it.
    tagged = prefix_max_in_buckets(
        starts,
        keys,
        "t_us",
        F.when(F.col("is_start"), F.col("t_us")),
        "start_us",
        inclusive=True,
        tie_order=[F.col("is_start").desc()],
        bucket_bound=bound,
    )
    sessions = tagged.groupBy("event_name", "start_us").agg(
        F.max("t_us").alias("last_us"), F.count(F.lit(1)).alias("n")
    )
    return sessions.select(
        "event_name",
        F.timestamp_micros("start_us").alias("session_start"),
        F.timestamp_micros(F.col("last_us") + gap_us).alias("session_end"),
        "n",
    )


def pair_with_latest(
    valid: DataFrame, left_name: str = "B", right_name: str = "A"
) -> DataFrame:
    """Pair each ``left_name`` event with the latest ``right_name`` event at or before it.

    Both sides are first reduced to one event per serial with its smallest
    event time. Ties in time go to the higher serial. This is an as-of join
    computed as a running maximum over the merged time order, so it needs
    neither a range join nor one task per name.
    """
    both = valid.where(F.col("event_name").isin(left_name, right_name))
    firsts = both.groupBy("event_name", "serial").agg(F.unix_micros(F.min("event_time")).alias("t_us"))
    # Right-side events sort before left-side events of the same time.
    marked = firsts.withColumn("_side", F.when(F.col("event_name") == right_name, 0).otherwise(1)).withColumn(
        "_pair", F.lit(0)
    )
    latest = running_max(
        marked,
        ["_pair"],
        "t_us",
        F.when(F.col("_side") == 0, F.struct(F.col("t_us"), F.col("serial"))),
        "_match",
        inclusive=True,
        tie_order=[F.col("_side")],
    )
    lefts = latest.where(F.col("_side") == 1)
    return lefts.select(
        F.col("serial").alias("b_serial"),
        F.timestamp_micros("t_us").alias("b_time"),
        F.col("_match.serial").alias("a_serial"),
        F.timestamp_micros(F.col("_match.t_us")).alias("a_time"),
        (F.col("t_us") - F.col("_match.t_us")).alias("gap_us"),
    )


def per_name_window_counts(events: DataFrame, size_seconds: int, names: Sequence[str] = ("A", "B")) -> DataFrame:
    """Counts of two event names side by side per tumbling event-time window, with their ratio."""
    a, b = names
    picked = events.where(F.col("event_time").isNotNull() & F.col("event_name").isin(a, b))
    counts = picked.groupBy(F.window("event_time", f"{size_seconds} seconds").start.alias("window_start")).agg(
        F.count_if(F.col("event_name") == a).alias("a_count"),
        F.count_if(F.col("event_name") == b).alias("b_count"),
    )
    return counts.withColumn(
        "ratio", F.when(F.col("b_count") > 0, F.col("a_count") / F.col("b_count"))
    )

