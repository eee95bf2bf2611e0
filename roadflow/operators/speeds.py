"""Smoothed sensor speeds: the batch form of the live job.

Definitions shared by every job here:

* Readings are decodable highway realtime messages, one per (partition, offset).
* A batch is an arrival second: ``batch_id = floor(epoch seconds of timestamp)``.
* Healthy readings have status exactly ``OK``.
* A sensor is a distinct (link_id, lat, lon) of the newest configuration; a
  reading without a location is dropped, an id at two places feeds two sensors.
* In each batch a sensor *takes* its last-arriving healthy reading, the one with
  the highest (partition, offset); several readings in one batch are not
  averaged, and a late measurement time does not matter.
* Its speed after a batch is the mean over its last ``window`` taken readings
  (batches in which it had one), fewer at the start; NaN propagates.

Everything is computed per link_id first and joined to the (small, size-checked)
location table at the end, because all locations of one id share one history.
The per-batch reduction is a partial aggregate, so a detector that sends many
readings per second is cut to one row per second before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefmt import epoch_text
from ..sources import feeds
from .readings import attach_locations, healthy, only_located, sensor_readings

WINDOW = 5


def taken_readings(messages: DataFrame, config: DataFrame, topic: str = feeds.HIGHWAY_REALTIME) -> DataFrame:
    """Per link_id and batch: the last-arriving healthy reading of a located id.

    Columns: link_id, batch_id, partition, offset, date_and_time, speed.
    Identical archive copies cannot change a maximum, so no repeat check runs.
    """
    readings = only_located(healthy(sensor_readings(messages, topic=topic, distinct=False)), config)
    last = (readings.groupBy("link_id", "batch_id")
            .agg(F.max_by(F.struct("partition", "offset", "date_and_time", "speed"),
                          F.struct("partition", "offset")).alias("r")))
    return last.select("link_id", "batch_id", "r.partition", "r.offset", "r.date_and_time", "r.speed")


def last_reading_per_batch(messages: DataFrame, config: DataFrame) -> DataFrame:
    """Per sensor and batch, the last-arriving healthy located reading."""
    taken = attach_locations(taken_readings(messages, config), config)
    return taken.select("batch_id", F.col("link_id").alias("sensorId"), "lat", "lon", "partition", "offset",
                        "date_and_time", "speed")


def rolled_speeds(taken: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``speed_avg`` (mean over this and up to window-1 earlier taken batches)
    and ``next_batch`` (the id's next taken batch) per link_id, in one sorted pass."""
    order = Window.partitionBy("link_id").orderBy("batch_id")
    return (taken
            .withColumn("speed_avg", F.avg("speed").over(order.rowsBetween(-(window - 1), 0)))
            .withColumn("next_batch", F.lead("batch_id").over(order)))


def rolling_speed(messages: DataFrame, config: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per sensor and batch in which it takes a reading, with its new average."""
    rolled = rolled_speeds(taken_readings(messages, config), window)
    return attach_locations(rolled, config).select(
        "batch_id", epoch_text("date_and_time").alias("date_and_time"),
        F.col("link_id").alias("sensorId"), "lat", "lon", F.col("speed_avg").alias("speed"))


def raw_batches(messages: DataFrame, topic: str = feeds.HIGHWAY_REALTIME) -> DataFrame:
    """Distinct arrival seconds with at least one message of the topic, whatever its payload."""
    return (feeds.select_topics(messages, topic).select(feeds.batch_id("timestamp").alias("batch_id"))
            .distinct())


def speed_snapshots(messages: DataFrame, config: DataFrame, window: int = WINDOW) -> DataFrame:
    """After every batch with any message of the topic, every sensor seen so far.

    Each taken batch of an id holds until its next one; its rows are spread
    over the seconds up to the next taken batch (the last one runs to the final
    batch) and matched to the batches that had messages. Locations and texts are
    added before that, and the batch list is broadcast (the result has a row per
    sensor for each of its seconds), so the many rows of the result never move.
    """
    rolled = rolled_speeds(taken_readings(messages, config), window)
    batches = raw_batches(messages)
    last_batch = batches.select(F.max("batch_id")).scalar()
    placed = attach_locations(rolled, config).select(
        "batch_id", F.coalesce(F.col("next_batch") - 1, last_batch).alias("upto"), epoch_text("date_and_time").alias("date_and_time"),
        F.col("link_id").alias("sensorId"), "lat", "lon", F.col("speed_avg").alias("speed"))
    record = ["date_and_time", "sensorId", "lat", "lon", "speed"]
    # hours first, then the seconds inside each: no row holds more than an hour, however long a sensor is silent
    hours = placed.select("batch_id", "upto", *record, F.explode(F.sequence(
        F.floor(F.col("batch_id") / 3600), F.floor(F.col("upto") / 3600))).alias("hour"))
    seconds = F.sequence(F.greatest("batch_id", F.col("hour") * 3600), F.least("upto", F.col("hour") * 3600 + 3599))
    spread = hours.select(F.explode(seconds).alias("batch_id"), *record)
    return spread.join(F.broadcast(batches), "batch_id").select("batch_id", *record)


def speeds_as_of(messages: DataFrame, config: DataFrame, last_batch=None, window: int = WINDOW,
                 with_batch: bool = False, topic: str = feeds.HIGHWAY_REALTIME) -> DataFrame:
    """Each sensor's record after the last batch not later than ``last_batch`` (all when None).

    Only each id's last ``window`` taken batches matter; Spark drops the older
    ones before it shuffles by id.
    """
    taken = taken_readings(messages, config, topic)
    if last_batch is not None:
        taken = taken.where(F.col("batch_id") <= F.lit(last_batch))
    newest_first = Window.partitionBy("link_id").orderBy(F.desc("batch_id"))
    last = taken.withColumn("age", F.row_number().over(newest_first)).where(F.col("age") <= window)
    latest = (last.groupBy("link_id")
              .agg(F.max(F.struct("batch_id", "date_and_time")).alias("r"), F.avg("speed").alias("speed_avg"))
              .select("link_id", "r.batch_id", "r.date_and_time", "speed_avg"))
    cols = [epoch_text("date_and_time").alias("date_and_time"), F.col("link_id").alias("sensorId"),
            "lat", "lon", F.col("speed_avg").alias("speed")]
    if with_batch:
        cols.insert(0, "batch_id")
    return attach_locations(latest, config).select(*cols)


def current_speeds(messages: DataFrame, config: DataFrame, window: int = WINDOW,
                   topic: str = feeds.HIGHWAY_REALTIME) -> DataFrame:
    """Each sensor's smoothed speed and location after the whole feed of ``topic``."""
    return speeds_as_of(messages, config, None, window, topic=topic)


def speed_records(messages: DataFrame, config: DataFrame, as_of: str, window: int = WINDOW) -> DataFrame:
    """Records as of a UTC time: only batches with batch_id <= epoch seconds of ``as_of`` count."""
    from ..functions.timefmt import utc_epoch_seconds

    return speeds_as_of(messages, config, utc_epoch_seconds(as_of), window)


def freeway_speeds(messages: DataFrame, config: DataFrame, window: int = WINDOW) -> DataFrame:
    """Mean current speed per (onstreet, direction) of the newest configuration.

    A sensor counts under each distinct (onstreet, direction) its newest rows
    give; NaN speeds are left out; a null direction is its own group.
    """
    from .inventory import latest_config
    from .joins import broadcast_if_small

    current = current_speeds(messages, config, window)
    streets = (latest_config(config).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
               .select(F.col("link_id").alias("sensorId"), "lat", "lon", "onstreet", "direction").distinct())
    joined = current.where(~F.isnan("speed")).join(broadcast_if_small(streets), ["sensorId", "lat", "lon"])
    return joined.groupBy("onstreet", "direction").agg(
        F.count("*").alias("sensors"), F.avg("speed").alias("avg_speed"))
