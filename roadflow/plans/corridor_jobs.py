"""Jobs over the arterial inventory, corridor requests and arterial measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import arterial, corridors
from ..sources.tables import Tables


def first_sensor_at_intersection(spark: SparkSession, folder: str) -> DataFrame:
    """One sensor row per intersection, chosen deterministically."""
    return corridors.first_sensor_at_intersection(Tables(spark, folder).arterial_config)


def intersection_points(spark: SparkSession, folder: str) -> DataFrame:
    """Where each requested street meets its cross streets."""
    t = Tables(spark, folder)
    return corridors.intersection_points(t.corridor_requests, t.arterial_config)


def corridor_bearing(spark: SparkSession, folder: str) -> DataFrame:
    """Initial great-circle bearing of each corridor."""
    t = Tables(spark, folder)
    return corridors.corridor_ends(t.corridor_requests, t.arterial_config).select("request_id", "bearing")


def corridor_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Compass code of each corridor's bearing."""
    t = Tables(spark, folder)
    return corridors.corridor_ends(t.corridor_requests, t.arterial_config).select(
        "request_id", "bearing", "direction")


def corridor_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Bounding box of each corridor's endpoints."""
    t = Tables(spark, folder)
    return corridors.corridor_ends(t.corridor_requests, t.arterial_config).select(
        "request_id", "min_lat", "max_lat", "min_lon", "max_lon")


def corridor_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors on each corridor by the latitude-or-longitude rule."""
    t = Tables(spark, folder)
    return corridors.corridor_sensors(t.corridor_requests, t.arterial_config, "either")


def corridor_box_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors on each corridor inside the endpoints' box."""
    t = Tables(spark, folder)
    return corridors.corridor_sensors(t.corridor_requests, t.arterial_config, "box").select(
        "request_id", "link_id", "lat", "lon")


def corridor_sensor_list(spark: SparkSession, folder: str) -> DataFrame:
    """Quoted, comma-separated member ids per corridor."""
    t = Tables(spark, folder)
    return corridors.sensor_list(corridors.corridor_sensors(t.corridor_requests, t.arterial_config))


def corridor_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Every corridor request answered in one row."""
    t = Tables(spark, folder)
    return corridors.corridor_summary(t.corridor_requests, t.arterial_config)


def corridor_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Current arterial speed along each corridor."""
    t = Tables(spark, folder)
    return corridors.corridor_speeds(t.corridor_requests, t.arterial_config, t.arterial_readings)


def corridor_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Length of each requested corridor and the time that a drive along it takes now."""
    t = Tables(spark, folder)
    return corridors.corridor_travel_times(t.corridor_requests, t.arterial_config, t.arterial_readings)


def street_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Street names differing only in case or white space."""
    return corridors.street_name_variants(Tables(spark, folder).arterial_config)


def typed_readings(spark: SparkSession, folder: str, mode: str = "lenient") -> DataFrame:
    """Arterial rows coerced to typed id, time and speed."""
    return arterial.typed_readings(Tables(spark, folder).arterial_readings, mode)


def arterial_interval_summary(spark: SparkSession, folder: str, seconds: int = 300) -> DataFrame:
    """Five-minute volume, occupancy and speed per arterial sensor."""
    return arterial.interval_summary(Tables(spark, folder).arterial_readings, seconds)


def arterial_rolling_speed(spark: SparkSession, folder: str, window: int = 5) -> DataFrame:
    """Average of the last five arterial measurements."""
    return arterial.rolling_speed(Tables(spark, folder).arterial_readings, window)
