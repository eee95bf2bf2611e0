"""Jobs over the whole message archive and the bus feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import analytics, archive, freeways, inventory, transit
from ..operators.readings import decoded_messages
from ..functions import avro
from ..session import run_dir
from ..sources import feeds
from ..sources.tables import Tables


def message_dedup(spark: SparkSession, folder: str, clean_dir: str | None = None) -> DataFrame:
    """Write the repeat-free archive to ``clean_dir`` and flag messages resent under a new offset."""
    return archive.message_dedup(Tables(spark, folder).feed_messages, clean_dir or run_dir(spark, "clean_messages"))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing offset ranges per topic partition."""
    return archive.offset_gaps(Tables(spark, folder).feed_messages)


def topic_message_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, bytes and null payloads per topic and minute."""
    return archive.topic_message_rates(Tables(spark, folder).feed_messages)


def quarantine_bad_messages(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write undecodable known-layout messages (with key and payload) to a quarantine table."""
    from ..sources.versioned import VersionedTable

    table = VersionedTable(spark, out_dir or run_dir(spark, "quarantine"))
    return table.commit(archive.quarantine(Tables(spark, folder).feed_messages)).drop("key", "value")


def land_feed_archive(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Land the archive as one typed table per known feed plus a quarantine; per-topic counts."""
    return archive.land_feed_archive(Tables(spark, folder).feed_messages, out_dir or run_dir(spark, "landed"))


def heavy_hitter_keys_approx(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Keys carrying at least 1% of the highway feed."""
    return archive.heavy_hitter_keys(Tables(spark, folder).feed_messages, share=share)


def distinct_sensors_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct sensors per arrival minute."""
    return archive.distinct_sensors_per_minute(Tables(spark, folder).feed_messages)


def speed_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Healthy located speeds in five-unit buckets."""
    t = Tables(spark, folder)
    return analytics.speed_histogram(t.feed_messages, t.highway_config)


def speed_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90, p99 speed per freeway."""
    t = Tables(spark, folder)
    return analytics.speed_quantiles(t.feed_messages, t.highway_config)


def minute_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and minute of measurement: count, mean, min, max."""
    t = Tables(spark, folder)
    return analytics.minute_speeds(t.feed_messages, t.highway_config)


def sliding_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: mean over five-minute windows sliding by one minute."""
    t = Tables(spark, folder)
    return analytics.sliding_speeds(t.feed_messages, t.highway_config)


def freeway_queues(spark: SparkSession, folder: str) -> DataFrame:
    """Where traffic queues stand on each freeway and how far they reach, per five minutes."""
    t = Tables(spark, folder)
    return freeways.freeway_queues(t.feed_messages, t.highway_config)


def congestion_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each traffic jam from its first to its last queue, with its greatest extent."""
    return freeways.congestion_events(freeway_queues(spark, folder))


def detector_neighbour_check(spark: SparkSession, folder: str) -> DataFrame:
    """How far each highway detector's speeds are from those of its neighbours."""
    t = Tables(spark, folder)
    return freeways.detector_neighbour_check(t.feed_messages, t.highway_config)


def freeway_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """How long a drive along the whole of each freeway takes, per five-minute departure."""
    t = Tables(spark, folder)
    return freeways.freeway_travel_times(t.feed_messages, t.highway_config)


def fill_missing_speeds(spark: SparkSession, folder: str, start: str = "2026-03-02 14:00:00", table_dir: str | None = None) -> DataFrame:
    """Write a table with a speed for every sensor and minute of the hour from ``start``; its estimates are returned.

    So that the estimates can be judged, ten minutes of each sensor are hidden from them and estimated as well.
    """
    from ..operators.estimates import all_speeds
    from ..sources.versioned import VersionedTable

    t = Tables(spark, folder)
    hidden = F.floor(F.pmod("minute", F.lit(60)) / 10) == F.pmod("link_id", F.lit(6))
    table = VersionedTable(spark, table_dir or run_dir(spark, "all_speeds")).commit(
        all_speeds(t.feed_messages, t.highway_config, start, hidden=hidden))
    return table.where("estimate is not null").select("sensorId", "lat", "lon", "window_start", F.col("estimate").alias("speed"))


def bus_route_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Delay per route and ten-minute window."""
    return transit.route_delays(transit.bus_reports(Tables(spark, folder).feed_messages))


def bus_latest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each bus's latest report by arrival."""
    return transit.bus_latest_status(Tables(spark, folder).feed_messages)


def route_inventory_latest(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Merge the route inventory messages into a route table stored at ``table_dir``.

    An existing table is merged with the messages and rewritten as a new
    version folder; the newest version is what readers see.
    """
    from ..sources.versioned import VersionedTable

    table = VersionedTable(spark, table_dir or run_dir(spark, "routes"))
    incoming = transit.route_messages(Tables(spark, folder).feed_messages)
    merged = transit.merge_routes(table.read(), incoming)
    return table.commit(merged).select("route_id", "name", "active")


def inventory_upsert(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Merge highway inventory messages into the configuration and write it as a new table version."""
    from ..sources.versioned import VersionedTable

    t = Tables(spark, folder)
    msgs = decoded_messages(t.feed_messages, feeds.HIGHWAY_INVENTORY, avro.SENSOR_INVENTORY,
                            columns=("partition", "offset"), distinct=False)
    merged = inventory.upsert_inventory(t.highway_config, msgs)
    return VersionedTable(spark, table_dir or run_dir(spark, "highway_config")).commit(merged)


def nearest_sensors(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Three nearest other sensors of every sensor."""
    from ..operators.network import nearest_sensors as nearest

    return nearest(Tables(spark, folder).highway_config, k)


def street_network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected parts of the arterial street graph."""
    from ..operators.network import street_components

    return street_components(Tables(spark, folder).arterial_config)


def speed_forecast(spark: SparkSession, folder: str, cut: str = "2026-03-02 14:50:00",
                   model_dir: str | None = None) -> DataFrame:
    """Forecast each sensor's mean speed after ``cut``; the fitted model is saved to ``model_dir``."""
    from ..operators.models import speed_forecast as forecast

    t = Tables(spark, folder)
    return forecast(t.feed_messages, t.highway_config, cut, model_dir=model_dir or run_dir(spark, "speed_model"))


def sensor_profile_clusters(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """K-means clusters of per-sensor speed profiles over the hour."""
    from ..operators.models import profile_clusters

    t = Tables(spark, folder)
    return profile_clusters(t.feed_messages, t.highway_config, k)
