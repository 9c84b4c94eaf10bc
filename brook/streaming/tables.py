"""Tables that micro-batches update idempotently.

A micro-batch may run twice (a retry after a lost executor, or a restart
before its commit was recorded). Every write here is keyed by the batch id
and overwrites what an earlier attempt of the same batch wrote, so a retry
changes nothing:

* ``BatchTable`` keeps one folder per batch (``batch=<id>``). A batch writes only
  its own rows. Sixteen small folders are folded into one, and sixteen of those
  again, so a table of a million batches is read from a few dozen folders. With a
  ``merge`` rule, such as a sum per key, folding also combines rows.
* ``VersionedTable`` writes one full version per batch (``v=<id>``), each
  computed from the latest version older than the batch. It suits small tables
  whose every row may change. Versions that no retry can need any more are
  deleted, if this table object wrote them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _delete(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def committed_ranges(spark: SparkSession, base: str, prefix: str) -> list[tuple[int, int]]:
    """First and last id of each sub-folder ``<prefix><id>`` or ``<prefix><first>-<last>`` of ``base`` that is complete.

    A folder whose ids another one holds too has been folded into that, and is left out.
    """
    fs, root = _fs(spark, base)
    if not fs.exists(root):
        return []
    ranges = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                first, _, last = name[len(prefix):].partition("-")
                ranges.append((int(first), int(last or first)))
    return without_folded(ranges)


def without_folded(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The widest ranges, in order."""
    kept: list[tuple[int, int]] = []
    for first, last in sorted(ranges, key=lambda r: (r[0], -r[1])):
        if not kept or last > kept[-1][1]:
            kept.append((first, last))
    return kept


def committed_ids(spark: SparkSession, base: str, prefix: str) -> list[int]:
    """Ids of the complete sub-folders of ``base``."""
    return [last for _, last in committed_ranges(spark, base, prefix)]


# Folders of one size that are folded into one, and the bytes beyond which that is not worth a rewrite.
FOLD_FOLDERS = 16
FOLD_BYTES = 1 << 30


class BatchTable:
    """One Parquet folder per micro-batch under ``base``, old ones folded together.

    ``merge`` combines rows of several batches, as a sum per key does; readers get
    the combined rows. ``folders`` names partition folders and the column each
    one's name comes from; a reader may ask for one folder alone. Files are sorted
    by the columns in ``order``, so a filter on them skips most of a file.
    """

    prefix = "batch="

    def __init__(self, base: str, schema: T.StructType | str | None = None, merge: Callable[[DataFrame], DataFrame] | None = None,
                 folders: dict[str, str] | None = None, order: Sequence[str] = ()):
        self.base = base.rstrip("/")
        self.schema = schema
        self.merge = merge
        self.folders = folders or {}
        self.order = list(order)
        # Committed ranges of batches: listed once, then kept up to date by ``write``,
        # so a long stream does not list its table on every batch.
        self._ranges: list[tuple[int, int]] | None = None
        self._written: set[tuple[int, int]] = set()
        self._folded: list[tuple[int, int]] = []

    def folder(self, first: int, last: int | None = None) -> str:
        return f"{self.base}/{self.prefix}{first}" + (f"-{last}" if last not in (None, first) else "")

    def ranges(self, spark: SparkSession) -> list[tuple[int, int]]:
        """First and last batch of each folder that holds current rows."""
        if self._ranges is None:
            self._ranges = committed_ranges(spark, self.base, self.prefix)
        return list(self._ranges)

    def ids(self, spark: SparkSession) -> list[int]:
        """The last batch of each folder."""
        return [last for _, last in self.ranges(spark)]

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch's rows, replacing any earlier attempt of the same batch, and fold older batches.

        Only batches before this one are folded. They are committed, so no retry
        can change them.
        """
        spark = df.sparkSession
        for old in self._folded:  # replaced while an earlier batch ran, so that its readers could finish
            _delete(spark, self.folder(*old))
        self._folded = []
        self._save(df, batch_id, batch_id)
        while (run := self._foldable(spark, batch_id)):
            rows = self._read(spark, run)
            self._save(rows if self.merge or self.folders else rows.hint("rebalance"), run[0][0], run[-1][1])
            self._folded += [r for r in run if r in self._written]
            self._written -= set(run)

    def _save(self, df: DataFrame, first: int, last: int) -> None:
        known = self.ranges(df.sparkSession)
        if self.folders:
            df = df.withColumns({name: F.col(column) for name, column in self.folders.items()}).hint("rebalance", *self.folders)
        if self.order:
            df = df.sortWithinPartitions(*self.folders, *self.order)
        df.write.mode("overwrite").parquet(self.folder(first, last), partitionBy=list(self.folders) or None)
        self._written.add((first, last))
        self._ranges = without_folded([*known, (first, last)])

    def _foldable(self, spark: SparkSession, before: int) -> list[tuple[int, int]]:
        """The newest ``FOLD_FOLDERS`` folders older than a batch, if they are of one size and worth a rewrite."""
        older = [r for r in self.ranges(spark) if r[1] < before][-FOLD_FOLDERS:]

        def size(batches: tuple[int, int]) -> int:
            count, power = batches[1] - batches[0] + 1, 0
            while count >= FOLD_FOLDERS:
                count, power = count // FOLD_FOLDERS, power + 1
            return power

        same = list(takewhile(lambda r: size(r) == size(older[-1]), reversed(older)))
        if len(same) < FOLD_FOLDERS:
            return []
        if self.merge is None:
            fs, _ = _fs(spark, self.base)
            paths = [spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder(*r)) for r in older]
            if sum(fs.getContentSummary(p).getLength() for p in paths) > FOLD_BYTES:
                return []
        return older

    def _read(self, spark: SparkSession, ranges: list[tuple[int, int]], only: dict[str, str | int] | None = None) -> DataFrame:
        reader = spark.read.schema(self.schema) if self.schema else spark.read
        # Under one base, batches may be partitioned further.
        rows = reader.option("basePath", self.base).parquet(*[self.folder(*r) for r in ranges])
        for name, value in (only or {}).items():
            rows = rows.where(F.col(name) == value)
        rows = rows.drop("batch", *self.folders)
        return self.merge(rows) if self.merge else rows

    def read_all(self, spark: SparkSession, before: int | None = None, only: dict[str, str | int] | None = None) -> DataFrame | None:
        """Rows of all committed batches (older than ``before`` if given); without any, None or an empty table if the schema is known.

        ``only`` picks partition folders by name and value.
        """
        ranges = [r for r in self.ranges(spark) if before is None or r[1] < before]
        if not ranges:
            return spark.createDataFrame([], self.schema) if self.schema else None
        return self._read(spark, ranges, only)

    def read_latest(self, spark: SparkSession) -> DataFrame | None:
        """The most recent committed batch; without any, as ``read_all``."""
        ranges = self.ranges(spark)
        return self._read(spark, ranges[-1:]) if ranges else self.read_all(spark)

    def snapshot_writer(self) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function storing each batch's full result (complete mode).

        Once a snapshot is written, the older snapshots this writer made are
        deleted, so storage holds one full result, not one per trigger.
        """
        written: list[int] = []

        def write(df: DataFrame, batch_id: int) -> None:
            self._save(df, batch_id, batch_id)
            for old in [i for i in written if i < batch_id]:
                _delete(df.sparkSession, self.folder(old))
                written.remove(old)
                self._ranges.remove((old, old))
            if batch_id not in written:
                written.append(batch_id)

        return write


class VersionedTable:
    """A table replaced by a new full version for every micro-batch."""

    prefix = "v="

    def __init__(self, base: str, schema: T.StructType):
        self.base = base.rstrip("/")
        self.schema = schema
        self._written: list[int] = []

    def folder(self, version: int) -> str:
        return f"{self.base}/{self.prefix}{version}"

    def latest_before(self, spark: SparkSession, batch_id: int | None) -> DataFrame:
        """The newest committed version older than ``batch_id`` (empty if none)."""
        ids = committed_ids(spark, self.base, self.prefix)
        ids = [i for i in ids if batch_id is None or i < batch_id]
        if not ids:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(self.folder(ids[-1]))

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table."""
        return self.latest_before(spark, None)

    def apply(self, batch: DataFrame, batch_id: int, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Write version ``batch_id`` as ``combine(previous version, batch)``.

        The previous version is the newest one older than this batch, so a
        retried batch recomputes the same version from the same input.
        """
        spark = batch.sparkSession
        older = [i for i in committed_ids(spark, self.base, self.prefix) if i < batch_id]
        previous = self.latest_before(spark, batch_id)
        combine(previous, batch).select(*self.schema.fieldNames()).write.mode("overwrite").parquet(
            self.folder(batch_id)
        )
        # A retry of this batch needs the version before it; versions older
        # than that, written by this table object, are no longer read.
        keep = older[-1] if older else None
        for old in [i for i in self._written if keep is not None and i < keep]:
            _delete(spark, self.folder(old))
            self._written.remove(old)
        if batch_id not in self._written:
            self._written.append(batch_id)


def one_row_per_key(keys: list[str], **values: Callable[[str], Column]) -> Callable[[DataFrame], DataFrame]:
    """Merge rule of a ``BatchTable``: each value column reduced per key by a function such as ``F.sum`` or ``F.max``."""
    return lambda rows: rows.groupBy(*keys).agg(*[reduce(name).alias(name) for name, reduce in values.items()])


def add_counts(keys: list[str], count_col: str = "n") -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Merge rule: sum ``count_col`` per key over the stored table and the batch."""

    def combine(previous: DataFrame, batch: DataFrame) -> DataFrame:
        both = previous.select(*keys, count_col).unionByName(batch.select(*keys, count_col))
        return both.groupBy(*keys).agg(F.sum(count_col).alias(count_col))

    return combine
