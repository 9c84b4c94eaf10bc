"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.workspace import run_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Parquet table ``name`` of the folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def whole_texts(documents: DataFrame, carry: bool = False) -> DataFrame:
    """``doc_id`` and ``text`` alone, so that no other column can clash; a null text becomes empty.

    With ``carry``, the row's other columns come along inside ``record``.
    """
    columns = [F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text")]
    return documents.select(*columns, *[record_of(documents)] * carry)


def record_of(documents: DataFrame) -> Column:
    """All columns but the text as one column ``record``."""
    return F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"]).alias("record")


def computed_once(df: DataFrame, *keep: str) -> DataFrame:
    """``df`` behind a generator, which no later filter passes.

    Catalyst moves a filter below the columns it reads by copying their
    expressions into it. Where such a column is read inside a lambda function,
    the copy would compute the whole array again for every element. Columns in
    ``keep`` go around the generator.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*[c for c in df.columns if c not in keep]))))


def with_new_text(results: DataFrame, documents: DataFrame) -> DataFrame:
    """The columns of ``documents`` again, from ``record`` and ``clean_text``; ``n_chars`` follows the text."""
    changed = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return results.select(*[changed.get(c, F.col("record").getField(c)).alias(c) for c in documents.columns])


def store(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Used for small intermediates that several later steps read. They are then
    computed once, and a lost executor costs no more than rereading a file.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
