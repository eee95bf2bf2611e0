"""Distributions and time windows of healthy located highway speeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timefmt import floor_epoch, representable
from ..sources.feeds import dealt
from .inventory import latest_config
from .joins import broadcast_if_small
from .readings import attach_locations, healthy, only_located, sensor_readings


def located_healthy(messages: DataFrame, config: DataFrame) -> DataFrame:
    """Distinct healthy readings, once per location of their sensor."""
    return attach_locations(healthy(sensor_readings(messages)), config)


def speed_histogram(messages: DataFrame, config: DataFrame, width: float = 5.0, top: float = 100.0) -> DataFrame:
    """Readings per speed bucket: width*floor(speed/width) below ``top``, ``top`` above,
    null for NaN or negative speeds."""
    s = F.col("speed")
    bucket = (F.when(F.isnan(s) | (s < 0), F.lit(None).cast("double"))
              .when(s >= top, F.lit(top))
              .otherwise(F.floor(s / width) * width).cast("double"))
    return (located_healthy(messages, config).groupBy(bucket.alias("bucket"))
            .agg(F.count("*").alias("readings")))


def speed_quantiles(messages: DataFrame, config: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 (values taken from the data) and exact count per freeway.

    ``percentile_approx`` keeps a bounded summary per group and merges partial
    summaries, so a freeway with billions of readings costs no more memory.
    Rank error is at most 1/accuracy.
    """
    streets = (latest_config(config).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
               .select("link_id", "lat", "lon", "onstreet").distinct())
    r = healthy(sensor_readings(messages)).where(~F.isnan("speed"))
    joined = r.join(broadcast_if_small(streets), "link_id")
    q = F.percentile_approx("speed", [0.5, 0.9, 0.99], accuracy)
    return (joined.groupBy("onstreet").agg(F.count("*").alias("readings"), q.alias("q"))
            .select("onstreet", "readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def measured_once(messages: DataFrame, config: DataFrame | None = None) -> DataFrame:
    """Healthy readings, only of located sensors if ``config`` is given, with one per (link_id, date_and_time): the lowest
    (partition, offset); then NaN and negative speeds are left out.

    Computed per link_id (copies cannot change a minimum, so no repeat check).
    """
    r = healthy(sensor_readings(messages, distinct=False))
    if config is not None:
        r = only_located(r, config)
    one = (dealt(r, messages, "link_id", "date_and_time").groupBy("link_id", "date_and_time")
           .agg(F.min_by("speed", F.struct("partition", "offset")).alias("speed")))
    return one.where(~F.isnan("speed") & (F.col("speed") >= 0))


def link_speeds(messages: DataFrame, config: DataFrame, seconds: int = 60) -> DataFrame:
    """Per located link_id and window of measurement time: readings, mean, min and max speed."""
    one = measured_once(messages, config).select("link_id", floor_epoch("date_and_time", seconds).alias("window_start"), "speed")
    return (dealt(one, messages, "link_id", "window_start").groupBy("link_id", "window_start")
            .agg(F.count("*").alias("readings"), F.avg("speed").alias("avg_speed"),
                 F.min("speed").alias("min_speed"), F.max("speed").alias("max_speed")))


def minute_speeds(messages: DataFrame, config: DataFrame, seconds: int = 60) -> DataFrame:
    """Per sensor and measurement-time minute: readings, mean, min and max speed."""
    return attach_locations(link_speeds(messages, config, seconds), config).select(
        F.col("link_id").alias("sensorId"), "lat", "lon", "window_start", "readings", "avg_speed",
        "min_speed", "max_speed")


def sliding_speeds(messages: DataFrame, config: DataFrame, length: str = "5 minutes",
                   slide: str = "1 minute") -> DataFrame:
    """Per sensor: mean speed over windows of measurement time of ``length`` every ``slide``.

    ``length`` is a whole number of slides: speeds are summed once per slide, and only
    these sums are copied into the windows that cover them.
    """
    one = measured_once(messages, config)
    measured = F.timestamp_seconds(representable("date_and_time"))
    slides = one.select("link_id", F.window(measured, slide)["start"].alias("slide_start"), "speed")
    sums = (dealt(slides, messages, "link_id", "slide_start").groupBy("link_id", "slide_start")
            .agg(F.count("*").alias("n"), F.sum("speed").alias("total")))
    windows = sums.select("link_id", F.window("slide_start", length, slide).alias("w"), "n", "total")
    per = (dealt(windows, messages, "link_id", "w").groupBy("link_id", "w")
           .agg(F.sum("n").alias("readings"), (F.sum("total") / F.sum("n")).alias("avg_speed")))
    return attach_locations(per, config).select(
        F.col("link_id").alias("sensorId"), "lat", "lon", F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"), "readings", "avg_speed")
