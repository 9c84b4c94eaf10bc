"""Batch jobs over the broker record envelope."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brook.operators import records as R
from brook.sources.broker import archived_records
from brook.sources.tables import table_path

# Envelope columns in reporting order: where a record sits, then its content.
RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp", "timestampType", "key", "value"]


def _records(spark: SparkSession, data_dir: str, name: str = "event_records") -> DataFrame:
    return archived_records(spark, table_path(data_dir, name))


def event_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct event record classified as ``ok`` or by its first defect."""
    return R.validate_records(_records(spark, data_dir))


def offset_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset range, offsets held and offsets missing per topic partition of both record tables."""
    both = _records(spark, data_dir).unionByName(_records(spark, data_dir, "sentence_records"))
    return R.offset_coverage(both)


def key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per key within each event topic and the key's share of the topic."""
    return R.key_skew(_records(spark, data_dir))


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event records captured more than once at the same topic, partition and offset."""
    return R.duplicate_records(_records(spark, data_dir))


def subscribe_topic_pattern(spark: SparkSession, data_dir: str, pattern: str = "plant\\.events\\.(eu|replay)") -> DataFrame:
    """Event records of topics whose whole name matches ``pattern``, as a batch."""
    records = archived_records(spark, table_path(data_dir, "event_records"), pattern=pattern)
    return records.select(*RECORD_COLUMNS)


def read_assigned_partitions(spark: SparkSession, data_dir: str, assign: dict | None = None) -> DataFrame:
    """Event records of explicitly assigned topic partitions only, as a batch."""
    assign = assign or {"plant.events": [0, 1], "plant.events.eu": [2]}
    records = archived_records(spark, table_path(data_dir, "event_records"), assign=assign)
    return records.select(*RECORD_COLUMNS)
