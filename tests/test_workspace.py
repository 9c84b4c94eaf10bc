"""Where jobs keep their state: the session's checkpoint folder, a fresh sub-folder per run."""

from __future__ import annotations

from brook.workspace import checkpoint_root, materialize, run_folder


def test_runs_get_distinct_folders_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b
    assert a.startswith(root) and b.startswith(root)
    assert "checkpoints" in root


def test_materialize_cuts_lineage_and_keeps_rows(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS k").groupBy("k").count()
    kept = materialize(df)
    assert sorted(r["count"] for r in kept.collect()) == sorted(r["count"] for r in df.collect())
    assert "Aggregate" not in kept._jdf.queryExecution().logical().toString()


def test_spread_only_measures_and_reshuffles_narrow_inputs(spark):
    from brook.sources.tables import spread

    cores = spark.sparkContext.defaultParallelism
    calls = []

    def size():
        calls.append(1)
        return 1024

    narrow = spread(spark.range(10).coalesce(1), size)
    assert narrow.rdd.getNumPartitions() == cores and calls == [1]
    wide = spread(spark.range(10).repartition(cores), size)
    assert wide.rdd.getNumPartitions() == cores and calls == [1]
    big = spread(spark.range(10).coalesce(1), lambda: 1 << 40)
    assert big.rdd.getNumPartitions() == 1
