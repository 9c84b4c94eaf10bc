"""Jobs over records that carry the id of the producer that sent them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.operators import events as E
from brook.operators import producers as P
from brook.sources.tables import read_table
from brook.workspace import run_folder


def source_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every relayed record decoded, with its ``source``; repeats kept."""
    return E.decode_events(read_table(spark, data_dir, "source_event_records"), keep=["source"])


def correct_source_clocks(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Events with the error of their producer's clock and the time they really happened, written to a table under ``folder``."""
    folder = folder or run_folder(spark, "correct_source_clocks")
    timed = source_events(spark, data_dir).where(F.col("event_time").isNotNull())
    once = E.distinct_records(timed, ["source", "event_name", "event_time", "record_time"])
    corrected = P.with_clock_errors(once).select(
        "source", "topic", "partition", "offset", "event_name", "event_time", "clock_error_s", "corrected_time")
    corrected.write.mode("overwrite").parquet(f"{folder}/corrected_events")
    return spark.read.schema(corrected.schema).parquet(f"{folder}/corrected_events")


def equipment_on_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each producer's doors, motors, pumps, alarms and other equipment were on, and for how long."""
    return P.on_times(source_events(spark, data_dir))


def event_precursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event names that tend to come within 10 seconds before others at the same producer."""
    return P.precursors(source_events(spark, data_dir))
