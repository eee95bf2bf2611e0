"""Jobs over highway readings: decoding, health, location and smoothed speeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import avro
from ..functions import records as rec
from ..functions.timefmt import epoch_text
from ..operators import inventory, readings, speeds
from ..sources import feeds
from ..sources.tables import Tables


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# --- inventory ---------------------------------------------------------------------

def config_version(spark: SparkSession, folder: str) -> DataFrame:
    """Newest config_id of each inventory (one number per table)."""
    t = _t(spark, folder)
    return inventory.config_version(t.highway_config, "highway").unionByName(
        inventory.config_version(t.arterial_config, "arterial"))


def latest_config(spark: SparkSession, folder: str) -> DataFrame:
    """Highway inventory rows of the newest version, all columns."""
    return inventory.latest_config(_t(spark, folder).highway_config)


def sensor_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (link_id, lat, lon) of the newest version."""
    return inventory.sensor_locations(_t(spark, folder).highway_config)


def sql_over_views(spark: SparkSession, folder: str, global_views: bool = False, version: int | None = None) -> DataFrame:
    """Sensor locations of one inventory version, by default the newest, through Spark SQL over named views.

    The inventory is registered as a session view (or a global one, visible to
    other sessions of the application) and queried with ``version`` as a bound
    parameter, so no value is spliced into SQL text.
    """
    config = _t(spark, folder).highway_config
    if global_views:
        config.createOrReplaceGlobalTempView("highway_config")
        name = "global_temp.highway_config"
    else:
        config.createOrReplaceTempView("highway_config")
        name = "highway_config"
    return spark.sql(
        f"SELECT DISTINCT link_id, lat, lon FROM {name} "
        f"WHERE config_id = COALESCE(:version, (SELECT MAX(config_id) FROM {name})) "
        "AND link_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL",
        args={"version": version})


def config_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors added, retired, moved or unchanged between the two newest versions."""
    return inventory.config_changes(_t(spark, folder).highway_config)


def duplicate_sensor_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Ids listed at more than one place in the newest version."""
    return inventory.duplicate_sensor_locations(_t(spark, folder).highway_config)


def sensor_location_history(spark: SparkSession, folder: str) -> DataFrame:
    """First and last version and version count of each (link_id, lat, lon)."""
    return inventory.sensor_location_history(_t(spark, folder).highway_config)


# --- readings ----------------------------------------------------------------------

def feed_select(spark: SparkSession, folder: str, environment: str = "dev", feed: str = "highway",
                kind: str = "realtime", prefix: str = feeds.DEFAULT_PREFIX) -> DataFrame:
    """Messages of one environment and feed, repeats dropped."""
    return feeds.feed_select(_t(spark, folder).feed_messages, environment, feed, kind, prefix)


def _decode_job(spark, folder, topic, layout, mode):
    t = _t(spark, folder)
    return readings.decoded_messages(t.feed_messages, topic, layout, columns=("partition", "offset"),
                                     mode=mode, decoded_col="__ok").drop("__ok")


def decode_sensor_readings(spark: SparkSession, folder: str, mode: str = "permissive",
                           layout: dict | str = avro.SENSOR_READING) -> DataFrame:
    """Typed fields of dev highway reading payloads."""
    return _decode_job(spark, folder, feeds.HIGHWAY_REALTIME, layout, mode)


def decode_sensor_inventory(spark: SparkSession, folder: str, mode: str = "permissive",
                            layout: dict | str = avro.SENSOR_INVENTORY) -> DataFrame:
    """Typed fields of highway inventory payloads."""
    return _decode_job(spark, folder, feeds.HIGHWAY_INVENTORY, layout, mode)


def decode_bus_realtime(spark: SparkSession, folder: str, mode: str = "permissive",
                        layout: dict | str = avro.BUS_REALTIME) -> DataFrame:
    """Typed fields of bus report payloads."""
    return _decode_job(spark, folder, feeds.BUS_REALTIME, layout, mode)


def decode_bus_inventory(spark: SparkSession, folder: str, mode: str = "permissive",
                         layout: dict | str = avro.BUS_INVENTORY) -> DataFrame:
    """Typed fields of route inventory payloads."""
    return _decode_job(spark, folder, feeds.BUS_INVENTORY, layout, mode)


def healthy_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Decodable dev highway readings with status exactly OK."""
    return readings.healthy_readings(_t(spark, folder).feed_messages)


def located_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Healthy readings with every current location of their sensor."""
    t = _t(spark, folder)
    return readings.located_readings(t.feed_messages, t.highway_config)


def located_readings_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Healthy readings where their sensor stood when it measured, following the inventory messages."""
    t = _t(spark, folder)
    return readings.located_readings_as_of(t.feed_messages, t.highway_config)


def unlocated_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Healthy readings whose sensor has no current location, per id."""
    t = _t(spark, folder)
    return readings.unlocated_readings(t.feed_messages, t.highway_config)


def reading_times(spark: SparkSession, folder: str, zone: str = "America/Los_Angeles") -> DataFrame:
    """Each reading's measurement time as text in UTC and in ``zone`` (daylight saving applied)."""
    r = readings.sensor_readings(_t(spark, folder).feed_messages)
    return r.select("partition", "offset", "date_and_time",
                    epoch_text("date_and_time").alias("utc"), epoch_text("date_and_time", zone).alias("local"))


def reading_status_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per sensor and status exactly as sent."""
    return readings.reading_status_profile(_t(spark, folder).feed_messages)


def sensor_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and UTC day: messages, decodable readings and readings by status, and the healthy share."""
    return readings.sensor_health_daily(_t(spark, folder).feed_messages)


def top_talker_sensors(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ten ids sending the most readings."""
    return readings.top_talkers(_t(spark, folder).feed_messages, n)


def speed_outliers(spark: SparkSession, folder: str, max_speed: float = 120.0) -> DataFrame:
    """Healthy readings with NaN, negative or implausibly high speed."""
    return readings.speed_outliers(_t(spark, folder).feed_messages, max_speed)


def late_readings(spark: SparkSession, folder: str, max_lag: int = 60) -> DataFrame:
    """Readings arriving long after measurement or out of order."""
    return readings.late_readings(_t(spark, folder).feed_messages, max_lag)


def sensor_outages(spark: SparkSession, folder: str, gap_seconds: int = 300) -> DataFrame:
    """Silences longer than five minutes per sensor."""
    return readings.sensor_outages(_t(spark, folder).feed_messages, gap_seconds)


def stale_sensors(spark: SparkSession, folder: str, silence: int = 300) -> DataFrame:
    """Current sensors silent near the end of the feed."""
    t = _t(spark, folder)
    return readings.stale_sensors(t.feed_messages, t.highway_config, silence)


def batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, decodable and healthy readings per arrival-second batch."""
    from ..operators.archive import batch_counts as counts

    return counts(_t(spark, folder).feed_messages)


# --- speeds ------------------------------------------------------------------------

def last_reading_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's last-arriving reading per arrival second."""
    t = _t(spark, folder)
    return speeds.last_reading_per_batch(t.feed_messages, t.highway_config)


def rolling_speed(spark: SparkSession, folder: str, window: int = speeds.WINDOW) -> DataFrame:
    """Average of the last five taken readings, at every batch a sensor reports."""
    t = _t(spark, folder)
    return speeds.rolling_speed(t.feed_messages, t.highway_config, window)


def speed_snapshots(spark: SparkSession, folder: str, window: int = speeds.WINDOW) -> DataFrame:
    """Every known sensor's record after every non-empty batch."""
    t = _t(spark, folder)
    return speeds.speed_snapshots(t.feed_messages, t.highway_config, window)


def current_speeds(spark: SparkSession, folder: str, window: int = speeds.WINDOW) -> DataFrame:
    """Each sensor's smoothed speed and location after the whole feed."""
    t = _t(spark, folder)
    return speeds.current_speeds(t.feed_messages, t.highway_config, window)


def prod_current_speeds(spark: SparkSession, folder: str, window: int = speeds.WINDOW) -> DataFrame:
    """Current smoothed speeds from the production highway feed, located with the same inventory."""
    t = _t(spark, folder)
    return speeds.current_speeds(t.feed_messages, t.highway_config, window, topic=feeds.HIGHWAY_REALTIME_PROD)


def speed_records(spark: SparkSession, folder: str, as_of: str = "2026-03-02 14:30:00") -> DataFrame:
    """The records as of a given time."""
    t = _t(spark, folder)
    return speeds.speed_records(t.feed_messages, t.highway_config, as_of)


def freeway_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Mean current speed per freeway and direction."""
    t = _t(spark, folder)
    return speeds.freeway_speeds(t.feed_messages, t.highway_config)


def records_to_json(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Current speed records as JSON objects, one object per line, in a new version
    folder under ``out_dir``.

    The result is read back from the written files, keyed by sensorId, lat, lon.
    """
    from ..session import run_dir
    from ..sources.versioned import mark_committed, next_version_path

    out = rec.records_to_json(current_speeds(spark, folder))
    target = next_version_path(spark, out_dir or run_dir(spark, "speed_records_json"))
    out.select("json").write.mode("errorifexists").text(target)
    mark_committed(spark, target)
    lines = spark.read.text(target).select(F.col("value").alias("json"))
    key = F.from_json("json", "sensorId INT, lat DOUBLE, lon DOUBLE")
    return lines.select(key.alias("k"), "json").select("k.sensorId", "k.lat", "k.lon", "json")


def records_from_json(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the JSON form of the current records (those with a number speed) back into columns."""
    current = current_speeds(spark, folder).where(~F.isnan("speed"))
    return rec.records_from_json(rec.records_to_json(current).select("json"))
