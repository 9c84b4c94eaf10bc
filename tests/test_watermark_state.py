"""How watermarked counts keep their state. All events are made up."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

from brook.plans import watermark_jobs
from brook.sources.broker import ENVELOPE, archived_records
from brook.streaming.run import session_settings

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def test_state_has_no_more_parts_than_it_needs(spark, scratch_dir):
    rows = []
    for i in range(20):
        at = START + timedelta(seconds=i)
        payload = json.dumps({"EventName": "A", "EventTime": f"{at:%Y-%m-%d %H:%M:%S}", "Value": str(i)})
        rows.append((None, payload.encode(), "t", 0, i, at, 0))
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.parquet(f"{scratch_dir}/source")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "60"}):
        records = archived_records(spark, f"{scratch_dir}/source", stream=True)
        counts = watermark_jobs.windowed_event_report(records, f"{scratch_dir}/run").collect()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "60"
    assert len(counts) == 21 and sum(r["n"] for r in counts) == 40
    parts = [p for p in Path(scratch_dir, "run/checkpoint/state/0").iterdir() if p.name.isdigit()]
    assert len(parts) == max(watermark_jobs.LEAST_STATE_PARTS, spark.sparkContext.defaultParallelism)
