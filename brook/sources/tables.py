"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from brook.sources.text import watched_files


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Inputs up to this size may be reshuffled to use every core; larger ones never are.
SPREAD_MAX_BYTES = 4 << 30


def input_bytes(spark: SparkSession, path: str, glob: str | None = None) -> int:
    """Size of the file ``path``, or of the files directly in folder ``path``.

    With ``glob``, that of the files and folders in ``path`` that match it. One
    listing of one folder level, as a file source makes itself; folders below
    are not descended into.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if glob:
        found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(p, glob)) or []
        statuses = [st for match in found for st in fs.listStatus(match.getPath())]
    elif fs.getFileStatus(p).isFile():
        return fs.getFileStatus(p).getLen()
    else:
        statuses = fs.listStatus(p)
    return sum(st.getLen() for st in statuses if st.isFile())


def spread(df: DataFrame, size_bytes: Callable[[], int]) -> DataFrame:
    """Spread a small batch scan that has fewer partitions than the cluster has cores.

    A Parquet file with one row group is read by one task, and per-row work
    after the scan (JSON, regex, splitting) would then run on one core. An
    input of at most ``SPREAD_MAX_BYTES`` is cheap to reshuffle round-robin.
    An input with at least as many partitions as cores is returned as it is
    without measuring it, so large inputs cost no extra listing and are
    never reshuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores and size_bytes() <= SPREAD_MAX_BYTES:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir`` as a batch frame."""
    path = table_path(data_dir, name)
    return spread(spark.read.parquet(path), lambda: input_bytes(spark, path))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int | None = None) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir`` as a stream of its files.

    The table may be one file or a folder of files. Files added later, to that
    folder or beside it under the same name pattern, are picked up as new
    micro-batches.
    """
    schema = spark.read.parquet(table_path(data_dir, name)).schema
    reader = watched_files(spark, schema, max_files_per_trigger, max_bytes_per_trigger)
    return reader.parquet(table_path(data_dir, f"{name}*"))
