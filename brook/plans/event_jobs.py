"""Batch jobs over JSON events captured from the broker.

Each job takes a SparkSession and the folder holding the input tables and
returns a DataFrame. The JSON payload is decoded once per record with
Spark's native parser; jobs that read the decoded events several times
materialise them first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.functions.events import encode_payload
from brook.functions.time import utc_date
from brook.operators import events as E
from brook.operators import lag as L
from brook.operators.windows import per_second_counts
from brook.operators.windows import windowed_event_counts as windowed_event_counts_of
from brook.sources.broker import archived_records
from brook.sources.tables import read_table, table_path
from brook.workspace import materialize


def event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The captured event topics as a batch frame of records."""
    return archived_records(spark, table_path(data_dir, "event_records"))


def decoded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event record decoded, repeats kept."""
    return E.decode_events(event_records(spark, data_dir))


def distinct_decoded_events(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Decoded events with repeated captures of one record counted once, keeping ``columns``."""
    return E.distinct_records(decoded_events(spark, data_dir), columns)


def lag_stats_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery lag per event name: count, min, max, mean and late events."""
    return L.lag_stats(distinct_decoded_events(spark, data_dir, ["event_name", "lag_us"]))


def lag_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 95th and 99th delivery-lag percentiles per event name."""
    return L.lag_percentiles(distinct_decoded_events(spark, data_dir, ["event_name", "lag_us"]))


def lag_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery lag and late share per topic partition."""
    return L.lag_by_partition(distinct_decoded_events(spark, data_dir, ["lag_us"]))


def lag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of delivery lag per event name."""
    return L.lag_histogram(distinct_decoded_events(spark, data_dir, ["event_name", "lag_us"]))


def late_share_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute of arrival: events with a lag, late events and their share."""
    return L.late_share_per_minute(distinct_decoded_events(spark, data_dir, ["record_time", "lag_us"]))


def event_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event name: events stamped after they reached the broker, and the largest lead."""
    return L.clock_skew(distinct_decoded_events(spark, data_dir, ["event_name", "lag_us"]))


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that reached the broker more than 5 seconds after their event time."""
    columns = ["event_name", "event_time", "record_time", "lag_us"]
    return L.late_events(distinct_decoded_events(spark, data_dir, columns))


def event_rate_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per name in one-second tumbling windows of event time."""
    return per_second_counts(decoded_events(spark, data_dir), "event_time", ["event_name"]).select(
        "event_name", "second", "n"
    )


def select_event_type(spark: SparkSession, data_dir: str, name: str = "A") -> DataFrame:
    """Decoded events of one event name, with both times, value and lag."""
    return E.select_events(decoded_events(spark, data_dir), name)


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per event name, as a batch; failed parses count under null."""
    return E.event_counts(decoded_events(spark, data_dir))


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable events (name, parsed time, digit-only value) with their ``serial``."""
    return E.valid_events(decoded_events(spark, data_dir))


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event name and serial, with the earliest times and the copy count."""
    return E.dedup_events(valid_events(spark, data_dir))


def serial_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges of serials never received, per event name."""
    valid = materialize(valid_events(spark, data_dir).select("event_name", "serial"))
    return E.serial_gaps(valid)


def event_time_gaps(spark: SparkSession, data_dir: str, silence_us: int = 5_000_000) -> DataFrame:
    """Silences longer than 5 seconds between consecutive events of a name."""
    valid = materialize(valid_events(spark, data_dir).select("event_name", "event_time"))
    return E.event_time_gaps(valid, silence_us)


def event_sessions(spark: SparkSession, data_dir: str, gap_us: int = 5_000_000) -> DataFrame:
    """Sessions of each event name separated by at least 5 seconds of silence."""
    timed = materialize(decoded_events(spark, data_dir).select("event_name", "event_time"))
    return E.event_sessions(timed, gap_us)


def b_with_last_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each B event paired with the latest A event at or before it in event time."""
    valid = valid_events(spark, data_dir).where(F.col("event_name").isin("A", "B"))
    return E.pair_with_latest(materialize(valid.select("event_name", "serial", "event_time")), "B", "A")


def ab_counts_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """A and B counts side by side per 10-second event-time window, with their ratio."""
    return E.per_name_window_counts(decoded_events(spark, data_dir), 10, ("A", "B"))


def windowed_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per name in 2-second windows sliding by 1 second over event time."""
    return windowed_event_counts_of(decoded_events(spark, data_dir), "2 seconds", "1 second")


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed event rows in the wire format: key is the event type, value the JSON payload."""
    events = read_table(spark, data_dir, "events")
    return events.select(
        "event_id",
        F.col("event_type").alias("key"),
        encode_payload("event_type", "ts", "event_id").alias("value"),
    )


def archive_rows(valid: DataFrame) -> DataFrame:
    """Valid events shaped for the archive, with the UTC ``event_date`` partition column."""
    return valid.select(
        "topic",
        "partition",
        "offset",
        "event_name",
        "serial",
        "event_time",
        "record_time",
        utc_date("event_time").alias("event_date"),
    )


def event_counts_per_arrival_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per event name for each one-second batch of arrival, as a batch."""
    return per_second_counts(decoded_events(spark, data_dir), "record_time", ["event_name"]).select(
        "second", "event_name", "n"
    )
