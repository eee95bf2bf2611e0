"""Results do not depend on the session time zone."""

from __future__ import annotations

import pytest

from roadflow.plans import archive_jobs, corridor_jobs, speed_jobs
from roadflow.plans import reference_sql as R
from tests.compare import assert_same, duck

JOBS = {
    "speed_records": (speed_jobs.speed_records, R.SPEED_RECORDS_SQL),
    "current_speeds": (speed_jobs.current_speeds, R.CURRENT_SPEEDS_SQL),
    "reading_times": (speed_jobs.reading_times, R.READING_TIMES_SQL),
    "minute_speeds": (archive_jobs.minute_speeds, R.MINUTE_SPEEDS_SQL),
    "sliding_speeds": (archive_jobs.sliding_speeds, R.SLIDING_SPEEDS_SQL),
    "bus_route_delays": (archive_jobs.bus_route_delays, R.BUS_ROUTE_DELAYS_SQL),
    "topic_message_rates": (archive_jobs.topic_message_rates, R.TOPIC_MESSAGE_RATES_SQL),
    "arterial_interval_summary": (corridor_jobs.arterial_interval_summary, R.ARTERIAL_INTERVAL_SUMMARY_SQL),
    "typed_readings": (corridor_jobs.typed_readings, R.TYPED_READINGS_SQL),
}


@pytest.fixture
def kolkata(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_half_hour_zone_gives_the_same_rows(kolkata, small_dir, name):
    job, sql = JOBS[name]
    assert_same(job(kolkata, small_dir), duck(small_dir), sql)


def test_profile_slots_ignore_the_zone(kolkata, small_dir, spark):
    got = {(r.sensorId, r.lat, r.lon): r.profile for r in archive_jobs.sensor_profile_clusters(kolkata, small_dir).collect()}
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = {(r.sensorId, r.lat, r.lon): r.profile for r in archive_jobs.sensor_profile_clusters(spark, small_dir).collect()}
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    assert got == want
