"""Each job equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from roadflow.plans import archive_jobs, corridor_jobs, speed_jobs
from roadflow.plans import reference_sql as R
from tests.compare import assert_same, duck

CASES = {
    "decode_sensor_readings": (speed_jobs.decode_sensor_readings, R.DECODE_SENSOR_READINGS_SQL),
    "healthy_readings": (speed_jobs.healthy_readings, R.HEALTHY_READINGS_SQL),
    "batch_counts": (speed_jobs.batch_counts, R.BATCH_COUNTS_SQL),
    "located_readings": (speed_jobs.located_readings, R.LOCATED_READINGS_SQL),
    "reading_status_profile": (speed_jobs.reading_status_profile, R.READING_STATUS_PROFILE_SQL),
    "last_reading_per_batch": (speed_jobs.last_reading_per_batch, R.LAST_READING_PER_BATCH_SQL),
    "rolling_speed": (speed_jobs.rolling_speed, R.ROLLING_SPEED_SQL),
    "current_speeds": (speed_jobs.current_speeds, R.CURRENT_SPEEDS_SQL),
    "prod_current_speeds": (speed_jobs.prod_current_speeds, R.PROD_CURRENT_SPEEDS_SQL),
    "speed_snapshots": (speed_jobs.speed_snapshots, R.SPEED_SNAPSHOTS_SQL),
    "speed_records": (speed_jobs.speed_records, R.SPEED_RECORDS_SQL),
    "top_talker_sensors": (speed_jobs.top_talker_sensors, R.TOP_TALKER_SENSORS_SQL),
    "speed_outliers": (speed_jobs.speed_outliers, R.SPEED_OUTLIERS_SQL),
    "unlocated_readings": (speed_jobs.unlocated_readings, R.UNLOCATED_READINGS_SQL),
    "late_readings": (speed_jobs.late_readings, R.LATE_READINGS_SQL),
    "sensor_outages": (speed_jobs.sensor_outages, R.SENSOR_OUTAGES_SQL),
    "stale_sensors": (speed_jobs.stale_sensors, R.STALE_SENSORS_SQL),
    "minute_speeds": (archive_jobs.minute_speeds, R.MINUTE_SPEEDS_SQL),
    "sliding_speeds": (archive_jobs.sliding_speeds, R.SLIDING_SPEEDS_SQL),
    "speed_histogram": (archive_jobs.speed_histogram, R.SPEED_HISTOGRAM_SQL),
    "freeway_speeds": (speed_jobs.freeway_speeds, R.FREEWAY_SPEEDS_SQL),
    "topic_message_rates": (archive_jobs.topic_message_rates, R.TOPIC_MESSAGE_RATES_SQL),
    "offset_gaps": (archive_jobs.offset_gaps, R.OFFSET_GAPS_SQL),
    "message_dedup": (archive_jobs.message_dedup, R.MESSAGE_DEDUP_SQL),
    "config_version": (speed_jobs.config_version, R.CONFIG_VERSION_SQL),
    "latest_config": (speed_jobs.latest_config, R.LATEST_CONFIG_SQL),
    "sensor_locations": (speed_jobs.sensor_locations, R.SENSOR_LOCATIONS_SQL),
    "sql_over_views": (speed_jobs.sql_over_views, R.SENSOR_LOCATIONS_SQL),
    "config_changes": (speed_jobs.config_changes, R.CONFIG_CHANGES_SQL),
    "duplicate_sensor_locations": (speed_jobs.duplicate_sensor_locations, R.DUPLICATE_SENSOR_LOCATIONS_SQL),
    "sensor_location_history": (speed_jobs.sensor_location_history, R.SENSOR_LOCATION_HISTORY_SQL),
    "first_sensor_at_intersection": (corridor_jobs.first_sensor_at_intersection, R.FIRST_SENSOR_AT_INTERSECTION_SQL),
    "intersection_points": (corridor_jobs.intersection_points, R.INTERSECTION_POINTS_SQL),
    "corridor_bearing": (corridor_jobs.corridor_bearing, R.CORRIDOR_BEARING_SQL),
    "corridor_direction": (corridor_jobs.corridor_direction, R.CORRIDOR_DIRECTION_SQL),
    "corridor_bounds": (corridor_jobs.corridor_bounds, R.CORRIDOR_BOUNDS_SQL),
    "corridor_sensors": (corridor_jobs.corridor_sensors, R.CORRIDOR_SENSORS_SQL),
    "corridor_box_sensors": (corridor_jobs.corridor_box_sensors, R.CORRIDOR_BOX_SENSORS_SQL),
    "corridor_sensor_list": (corridor_jobs.corridor_sensor_list, R.CORRIDOR_SENSOR_LIST_SQL),
    "corridor_summary": (corridor_jobs.corridor_summary, R.CORRIDOR_SUMMARY_SQL),
    "corridor_speeds": (corridor_jobs.corridor_speeds, R.CORRIDOR_SPEEDS_SQL),
    "street_name_variants": (corridor_jobs.street_name_variants, R.STREET_NAME_VARIANTS_SQL),
    "typed_readings": (corridor_jobs.typed_readings, R.TYPED_READINGS_SQL),
    "arterial_interval_summary": (corridor_jobs.arterial_interval_summary, R.ARTERIAL_INTERVAL_SUMMARY_SQL),
    "arterial_rolling_speed": (corridor_jobs.arterial_rolling_speed, R.ARTERIAL_ROLLING_SPEED_SQL),
    "decode_sensor_inventory": (speed_jobs.decode_sensor_inventory, R.DECODE_SENSOR_INVENTORY_SQL),
    "decode_bus_realtime": (speed_jobs.decode_bus_realtime, R.DECODE_BUS_REALTIME_SQL),
    "decode_bus_inventory": (speed_jobs.decode_bus_inventory, R.DECODE_BUS_INVENTORY_SQL),
    "bus_route_delays": (archive_jobs.bus_route_delays, R.BUS_ROUTE_DELAYS_SQL),
    "bus_latest_status": (archive_jobs.bus_latest_status, R.BUS_LATEST_STATUS_SQL),
    "route_inventory_latest": (archive_jobs.route_inventory_latest, R.ROUTE_INVENTORY_LATEST_SQL),
    "inventory_upsert": (archive_jobs.inventory_upsert, R.INVENTORY_UPSERT_SQL),
    "feed_select": (speed_jobs.feed_select, R.FEED_SELECT_SQL),
    "freeway_queues": (archive_jobs.freeway_queues, R.FREEWAY_QUEUES_SQL),
    "freeway_travel_times": (archive_jobs.freeway_travel_times, R.FREEWAY_TRAVEL_TIMES_SQL),
    "congestion_events": (archive_jobs.congestion_events, R.CONGESTION_EVENTS_SQL),
    "detector_neighbour_check": (archive_jobs.detector_neighbour_check, R.DETECTOR_NEIGHBOUR_CHECK_SQL),
    "corridor_travel_times": (corridor_jobs.corridor_travel_times, R.CORRIDOR_TRAVEL_TIMES_SQL),
    "located_readings_as_of": (speed_jobs.located_readings_as_of, R.LOCATED_READINGS_AS_OF_SQL),
    "reading_times": (speed_jobs.reading_times, R.READING_TIMES_SQL),
    "records_from_json": (speed_jobs.records_from_json, R.RECORDS_FROM_JSON_SQL),
    "sensor_health_daily": (speed_jobs.sensor_health_daily, R.SENSOR_HEALTH_DAILY_SQL),
    "quarantine_bad_messages": (archive_jobs.quarantine_bad_messages, R.QUARANTINE_BAD_MESSAGES_SQL),
    "land_feed_archive": (archive_jobs.land_feed_archive, R.LAND_FEED_ARCHIVE_SQL),
}

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    from tests.conftest import data_dir

    folder = data_dir(scale)
    job, sql = CASES[name]
    assert_same(job(spark, folder), duck(folder), sql)
