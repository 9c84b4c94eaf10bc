"""Physical-plan properties the jobs rely on to scale."""

from __future__ import annotations

from brook.plans import event_jobs, text_jobs
from brook.sources.broker import archived_records
from brook.sources.tables import table_path


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_per_group_limits_before_the_shuffle(spark, sf001):
    plan = _plan(text_jobs.top_words_per_topic(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_stop_words_are_a_broadcast_anti_join(spark, sf001):
    plan = _plan(text_jobs.drop_stop_words(spark, sf001))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


def test_partition_assignment_is_pushed_into_the_scan(spark, sf001):
    records = archived_records(spark, table_path(sf001, "event_records"), assign={"plant.events": [0, 1]})
    plan = _plan(records)
    assert "PushedFilters: [" in plan and "EqualTo(topic,plant.events)" in plan


def test_payloads_are_parsed_once(spark, sf001):
    plan = _plan(event_jobs.lag_by_partition(spark, sf001))
    assert plan.count("Generate inline") == 1


def test_top_k_is_a_bounded_sort(spark, sf001):
    plan = _plan(text_jobs.popular_landed_words(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_global_rank_shuffles_its_input_once(spark, sf001):
    df = text_jobs.words_by_frequency(spark, sf001)
    df.collect()
    plan = _plan(df)
    final = plan.split("== Final Plan ==")[1].split("== Initial Plan ==")[0]
    lines = final.splitlines()
    real = [line for line in lines if "Exchange rangepartitioning" in line and "ReusedExchange" not in line]
    # The ranked frame is stored; only the result's own order may shuffle again.
    assert len(real) <= 1


def test_late_filter_runs_before_the_dedup_shuffle(spark, sf001):
    lines = _plan(event_jobs.late_events(spark, sf001)).splitlines()
    shuffle = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    late_filter = next(i for i, line in enumerate(lines) if "Filter" in line and "5000000" in line)
    # The plan prints parents first, so a larger index is closer to the scan.
    assert late_filter > shuffle
