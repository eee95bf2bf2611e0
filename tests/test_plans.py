"""Physical plans: no cross products, and Python only where payloads are decoded."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadflow.plans import archive_jobs, corridor_jobs, speed_jobs

JOBS = {
    "current_speeds": speed_jobs.current_speeds, "speed_snapshots": speed_jobs.speed_snapshots,
    "rolling_speed": speed_jobs.rolling_speed, "located_readings": speed_jobs.located_readings,
    "batch_counts": speed_jobs.batch_counts, "late_readings": speed_jobs.late_readings,
    "unlocated_readings": speed_jobs.unlocated_readings, "stale_sensors": speed_jobs.stale_sensors,
    "freeway_speeds": speed_jobs.freeway_speeds, "minute_speeds": archive_jobs.minute_speeds,
    "sliding_speeds": archive_jobs.sliding_speeds, "offset_gaps": archive_jobs.offset_gaps,
    "topic_message_rates": archive_jobs.topic_message_rates, "speed_quantiles_approx": archive_jobs.speed_quantiles_approx,
    "corridor_summary": corridor_jobs.corridor_summary, "corridor_speeds": corridor_jobs.corridor_speeds,
    "arterial_interval_summary": corridor_jobs.arterial_interval_summary,
    "bus_route_delays": archive_jobs.bus_route_delays,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, small_dir, name):
    plan = _plan(JOBS[name](spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns_and_pushes_topic(spark, small_dir):
    plan = speed_jobs.current_speeds(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(topic,metro.dev.highway.realtime)" in plan
    assert "key:binary" not in plan


def test_copies_are_sought_in_parts_that_grow_in_number(spark):
    """Twice the messages: about twice the parts, and no hash table of all messages before they are dealt."""
    from roadflow.sources import feeds

    def parts(n):
        messages = spark.range(n).select(
            (F.col("id") % 3).cast("string").alias("topic"), (F.col("id") % 2).alias("partition"), (F.col("id") % (n // 2)).alias("offset"))
        one = feeds.distinct_messages(messages)
        plan = one._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1 and "HashAggregate" not in plan.split("Exchange hashpartitioning")[1]
        return int(plan.split("Exchange hashpartitioning(")[1].split("), ")[0].split(", ")[-1])

    assert 1.9 < parts(40_000_000) / parts(20_000_000) < 2.1
    assert feeds.distinct_messages(spark.range(1000).selectExpr("'t' topic", "0 partition", "id % 500 offset")).count() == 500


def test_snapshot_rows_do_not_move(spark, small_dir):
    """The rows of the result are made last: nothing is shuffled or sorted after the seconds are laid out."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = speed_jobs.speed_snapshots(spark, small_dir)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    above = plan[:plan.index("Generate explode")]
    assert "BroadcastHashJoin" in above and "SortMergeJoin" not in above


def test_speeds_are_grouped_in_parts_that_grow_in_number(spark, small_dir, monkeypatch):
    """Each grouping of a feed's speeds deals its rows into as many parts as the size of the feed asks for."""
    from roadflow.sources import feeds

    def parts(job):
        plan = _plan(job(spark, small_dir))
        return [int(line.split("), REPARTITION_BY_NUM")[0].split(", ")[-1]) for line in plan.splitlines() if "REPARTITION_BY_NUM" in line and "link_id" in line]

    few = parts(archive_jobs.sliding_speeds)
    monkeypatch.setattr(feeds, "PART_BYTES", 1000)
    assert len(few) == len(parts(archive_jobs.sliding_speeds)) == 3 and len(parts(archive_jobs.minute_speeds)) == 2
    assert min(parts(archive_jobs.sliding_speeds)) > max(few)


def test_forecast_does_not_copy_readings_to_its_cuts(spark):
    """A reading that 30 cuts learn from is summed up once: no row is multiplied and nothing is joined."""
    from roadflow.operators import models

    speeds = spark.range(1000).selectExpr("int(id % 9) link_id", "id * 7000000 t_us", "0 partition", "id offset", "double(id % 70) speed")
    plan = _plan(models.forecast_examples(speeds, list(range(3000, 6000, 60)), 6600))
    assert not any(step in plan for step in ("Generate", "Expand", "Join")) and plan.count("MapInArrow") == 1
