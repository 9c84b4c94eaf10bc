"""Exact k-nearest-neighbour search by inner product, as a join over Voronoi cells."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brook.llm.frames import read_table, store

#: Pivots grow as the square root of the number of vectors, up to this many.
MOST_PIVOTS = 2048
#: Queries in a group, and vectors in one task's slice of the data.
GROUP_QUERIES = 2048
SLICE_VECTORS = 50_000
#: Vectors multiplied with a group of queries at once: 64 MB of scores.
PRODUCT_VECTORS = 4096
#: Distances are compared with this relative slack, so that rounding prunes nothing that counts.
SLACK = 1e-6


def scaled_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and integer vector ``v``, each component times ``scale`` rounded down.

    Vectors that are null or empty, hold null or non-finite components, or have
    another length than most, take no part, nor do rows without an id.
    """
    v = F.col("embedding")
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = vectors.where(F.col("vec_id").isNotNull() & v.isNotNull() & (F.size(v) > 0) & finite)
    common = usable.groupBy(F.size(v).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return usable.where(F.size(v) == (common["n"] if common else 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(v, lambda x: F.floor(x.cast("double") * scale)).alias("v")
    )


def _rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lifted(x: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that gives all the same length.

    Among vectors of one length, the largest inner product is the smallest
    distance, so bounds by the triangle inequality hold for it.
    """
    x = x.astype("float64")
    return np.hstack([x, np.sqrt(np.maximum(longest**2 - (x**2).sum(axis=1), 0))[:, None]])


def _as_query(q: np.ndarray, longest: float) -> np.ndarray:
    """Queries stretched to the same length, which keeps the order of their scores."""
    q = q.astype("float64")
    norm = np.sqrt((q**2).sum(axis=1))[:, None]
    return np.hstack([q * np.where(norm > 0, longest / np.maximum(norm, 1e-300), 0), np.zeros((len(q), 1))])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0))


def _nearest(frame: DataFrame, pivots: np.ndarray, lift, longest: float) -> DataFrame:
    """Add each vector's nearest pivot as ``cell`` and the distance to it as ``dist``."""
    shared = frame.sparkSession.sparkContext.broadcast(pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                d = _distances(lift(_rows(batch.column("v")), longest), shared.value)
                cell = d.argmin(axis=1)
                near = d[np.arange(len(cell)), cell]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32()), pa.array(near)], [*batch.schema.names, "cell", "dist"])

    fields = ", ".join(f"{name} {kind}" for name, kind in frame.dtypes)
    return frame.mapInArrow(assign, f"{fields}, cell int, dist double")


def _best(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The ``k`` best vectors of a slice for each query of a group, ties to the smaller id."""
    q, ids = _rows(queries.column("v")), queries.column("rep").to_numpy()
    vectors = vectors.sort_by("rep")
    x, reps = _rows(vectors.column("v")), vectors.column("rep").to_numpy()
    # Doubles are exact up to 2**53 and much faster; larger products are added up as integers.
    peak = float(np.abs(q).max(initial=0)) * float(np.abs(x).max(initial=0)) * q.shape[1]
    kind = "float64" if peak < 2**53 else "int64"
    found = []
    for at in range(0, len(x), PRODUCT_VECTORS):
        scores = q.astype(kind) @ x[at : at + PRODUCT_VECTORS].astype(kind).T
        n = min(k, scores.shape[1])
        least = np.partition(scores, scores.shape[1] - n, axis=1)[:, scores.shape[1] - n]
        row, col = np.nonzero(scores >= least[:, None])
        found.append((row, col + at, scores[row, col].astype("int64")))
    row, col, score = (np.concatenate(c) for c in zip(*found, strict=True))
    order = np.lexsort((reps[col], -score, row))
    row, col, score = row[order], col[order], score[order]
    first = np.searchsorted(row, row)
    keep = np.arange(len(row)) - first < k
    return pa.table({"query": ids[row[keep]], "rep": reps[col[keep]], "score": score[keep]})


def _slot(column: str, slots: Column) -> Column:
    """Number under ``slots`` that a hash of ``column`` gives."""
    return F.pmod(F.xxhash64(column), slots).cast("int")


def _needed(cells: DataFrame, groups: list, pivots: np.ndarray, k: int) -> list[tuple[int, int]]:
    """Pairs of query group and data cell that may hold a neighbour, by the summaries of both.

    The ``k`` vectors nearest to each pivot bound how far a group's farthest
    k-th neighbour can be. A cell all of whose vectors are farther is left out.
    """
    near = Window.partitionBy("cell").orderBy("dist", "rep")
    closest = cells.select("cell", "dist", "rep").withColumn("rank", F.row_number().over(near)).where(F.col("rank") <= k).collect()
    radius = {r["cell"]: r["radius"] for r in cells.groupBy("cell").agg(F.max("dist").alias("radius")).collect()}
    at, to_pivot = np.array([r["cell"] for r in closest]), np.array([r["dist"] for r in closest])
    between, pairs = _distances(pivots, pivots), []
    for group in groups:
        g, reach = group["cell"], group["radius"]
        bounds = np.sort(between[g][at] + to_pivot)
        farthest = (reach + bounds[k - 1]) if len(bounds) >= k else math.inf
        pairs += [(g, c) for c, r in radius.items() if between[g][c] - reach - r <= farthest * (1 + SLACK) + SLACK]
    return pairs


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, group_queries: int = GROUP_QUERIES
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, exactly: ``query_id, rank, vec_id, score``.

    Both frames hold ``vec_id`` and ``embedding``. Components become integers,
    ``floor(scale * x)``. Ties go to the smaller id, and a query never finds
    its own id.

    Equal vectors are searched once, with their ``k + 1`` smallest ids, so a
    vector that fills a third of the table costs no more than any other.
    Queries and data are grouped by their nearest pivots. Summaries of the
    groups bound the distances, and data go only to the query groups that may
    need them. Each task multiplies one group of queries with one slice.

    Vectors that are null or empty, hold null or non-finite components, or have
    another length than most, take no part. Repeated ids count once, other
    columns are ignored, and an empty table gives no rows.
    """
    spark = vectors.sparkSession
    data = store(scaled_vectors(vectors, scale), "scaled-vectors")
    same = Window.partitionBy("v").orderBy("vec_id")
    few = data.dropDuplicates(["vec_id"]).withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1)
    distinct = store(few.groupBy("v").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).withColumn("rep", F.col("ids")[0]), "distinct-vectors")
    longest = F.sqrt(F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x)))
    n, longest = distinct.agg(F.count("*"), longest).first()
    wanted = data.join(queries.select(F.col("vec_id").cast("long").alias("vec_id")), "vec_id", "left_semi").dropDuplicates(["vec_id"])
    asked = store(wanted.join(distinct, "v").select(F.col("vec_id").alias("query_id"), "rep"), "asked")
    n_queries = asked.select("rep").distinct().count()
    if not n_queries:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    n_pivots = min(MOST_PIVOTS, math.isqrt(n) + 1)
    sample = distinct.orderBy(F.xxhash64("rep"), "rep").limit(n_pivots).toArrow()
    pivots = _lifted(_rows(sample.column("v")), longest)
    cells = store(_nearest(distinct.select("rep", "v"), pivots, _lifted, longest), "vector-cells")
    n_groups = min(len(pivots), math.ceil(n_queries / group_queries))
    asking = _nearest(distinct.select("rep", "v").join(asked.select("rep").distinct(), "rep", "left_semi"), pivots[:n_groups], _as_query, longest)
    asking = store(asking, "query-cells")
    groups = asking.groupBy("cell").agg(F.max("dist").alias("radius"), F.count("*").alias("n")).collect()

    # A group with too many queries is split, and so are the data that it needs.
    parts = {g["cell"]: math.ceil(g["n"] / group_queries) for g in groups}
    pairs = spark.createDataFrame(_needed(cells, groups, pivots, k + 1), "group int, cell int")
    sent = cells.select("rep", "v", "cell").join(F.broadcast(pairs), "cell")
    slices = F.lit(math.ceil(n / SLICE_VECTORS))
    here = F.broadcast(spark.createDataFrame(list(parts.items()), "group int, parts int"))
    left = asking.select("rep", "v", F.col("cell").alias("group")).join(here, "group").withColumn("part", _slot("rep", F.col("parts")))
    left = left.select("group", "part", F.explode(F.sequence(F.lit(0), slices - 1)).alias("slice"), "rep", "v")
    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    right = sent.join(here, "group").select("group", every_part, _slot("rep", slices).alias("slice"), "rep", "v")
    keys = ["group", "part", "slice"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        lambda q, x: _best(q, x, k + 1) if q.num_rows and x.num_rows else pa.table({c: pa.array([], pa.int64()) for c in ("query", "rep", "score")}),
        "query long, rep long, score long",
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "rep")
    found = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).join(distinct.select("rep", "ids"), "rep")
    ranked = F.slice(F.array_sort(F.flatten(F.collect_list(F.transform("ids", lambda i: F.struct((-F.col("score")).alias("minus"), i.alias("vec_id")))))), 1, k + 1)
    lists = found.groupBy("query").agg(ranked.alias("best"))
    others = F.slice(F.filter("best", lambda b: b["vec_id"] != F.col("query_id")), 1, k)
    result = asked.join(lists, asked["rep"] == lists["query"]).select("query_id", F.posexplode(others).alias("at", "b"))
    return result.select("query_id", (F.col("at") + 1).alias("rank"), F.col("b.vec_id").alias("vec_id"), (-F.col("b.minus")).alias("score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest neighbours, among all embeddings, of every one whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
