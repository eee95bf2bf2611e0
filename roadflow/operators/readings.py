"""Sensor readings from the message archive: decode, keep healthy, locate.

A reading is a message of a highway realtime topic whose payload decodes with
the reading layout. Its arrival-second batch is ``floor(epoch seconds of the
arrival timestamp)`` and arrival order is (partition, offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import avro
from ..session import staged
from ..sources import feeds
from .inventory import located_ids, newest_version, sensor_locations
from .joins import broadcast_if_small

HEALTHY_STATUS = "OK"
READING_FIELDS = ("link_id", "link_status", "date_and_time", "speed")


def decoded_messages(messages: DataFrame, topic: str | list[str], layout: dict | str,
                     columns: tuple[str, ...] = ("partition", "offset", "timestamp"),
                     mode: str = "permissive", decoded_col: str | None = None,
                     distinct: bool = True) -> DataFrame:
    """Messages of ``topic`` with the layout's fields decoded.

    The topic filter and the column projection are applied before decoding so
    that both reach the parquet scan. Without ``decoded_col`` undecodable
    messages are dropped; with it they are kept and flagged. ``distinct`` keeps
    one row per (partition, offset) (per topic when several are read); the
    repeat check runs on the decoded, narrow rows.
    """
    keep = list(dict.fromkeys([*columns, "value"]))
    if isinstance(topic, (list, tuple)) and len(topic) > 1 and "topic" not in keep:
        keep.insert(0, "topic")
    src = spread_if_coarse(feeds.select_topics(messages, topic).select(*keep))
    out = avro.decode_payloads(src, layout, mode=mode, decoded_col=decoded_col or "__decoded")
    if not decoded_col:
        out = out.where(F.col("__decoded")).drop("__decoded")
    if distinct:
        ids = [c for c in ("topic", "partition", "offset") if c in out.columns]
        out = feeds.distinct_messages(out, tuple(ids))
    return out


def spread_if_coarse(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster before CPU-heavy per-row work when the scan is too coarse.

    A large archive scans as many more splits than cores and is left alone; a
    file with a single row group scans as one task, and decoding it there
    would leave the other cores idle.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def sensor_readings(messages: DataFrame, topic: str = feeds.HIGHWAY_REALTIME,
                    distinct: bool = True, extra: tuple[str, ...] = ()) -> DataFrame:
    """Decodable readings: partition, offset, timestamp, batch_id and the four fields.

    ``distinct=False`` skips the repeat check; only aggregates that give the
    same answer on identical copies (max, max_by, distinct sets) may use it.
    """
    cols = ("partition", "offset", "timestamp", *extra)
    out = decoded_messages(messages, topic, avro.SENSOR_READING, columns=cols, distinct=distinct)
    return out.withColumn("batch_id", feeds.batch_id("timestamp"))


def healthy(readings: DataFrame) -> DataFrame:
    """Readings whose status is exactly OK (case and white space count)."""
    return readings.where(F.col("link_status") == HEALTHY_STATUS)


def healthy_readings(messages: DataFrame) -> DataFrame:
    """Decodable readings whose status is exactly OK: partition, offset and the four fields."""
    return healthy(sensor_readings(messages)).select("partition", "offset", *READING_FIELDS)


def only_located(readings: DataFrame, config: DataFrame) -> DataFrame:
    """Keep readings whose link_id has a location in the newest version (a semi-join)."""
    return readings.join(broadcast_if_small(located_ids(config)), "link_id", "left_semi")


def attach_locations(df: DataFrame, config: DataFrame) -> DataFrame:
    """Inner join to (link_id, lat, lon) of the newest version; an id at two places gives two rows."""
    return df.join(broadcast_if_small(sensor_locations(config)), "link_id", "inner")


def located_readings(messages: DataFrame, config: DataFrame) -> DataFrame:
    """Each healthy reading once per distinct location of its sensor."""
    readings = healthy(sensor_readings(messages))
    return attach_locations(readings, config).select(
        "batch_id", "partition", "offset", "link_id", "lat", "lon", "date_and_time", "speed")


def location_versions(messages: DataFrame, config: DataFrame) -> DataFrame:
    """Where each sensor stood and when: link_id, config_id, lat, lon, since, until (epoch seconds; null: open).

    Inventory messages of the newest version in ``config``, or of later ones, hold from their arrival on; of those
    that have arrived, the one with the highest version counts, then the latest. Until the first, the places
    in ``config`` hold. Messages that change nothing give no row, so a sensor has few however often it is announced.
    """
    newest = newest_version(config)
    arrived = decoded_messages(messages, feeds.HIGHWAY_INVENTORY, avro.SENSOR_INVENTORY, distinct=False).where(F.col("config_id") >= newest)
    best = arrived.groupBy("link_id", F.ceil(F.unix_micros("timestamp") / 1e6).alias("since")).agg(
        F.max(F.struct("config_id", "timestamp", "partition", "offset", "lat", "lon")).alias("best"))
    order = Window.partitionBy("link_id").orderBy("since")
    held = best.select("link_id", "since", F.max("best").over(order).alias("best")).select("link_id", "since", "best.config_id", "best.lat", "best.lon")
    place = F.struct("config_id", "lat", "lon")
    moved = held.withColumn("same", place.eqNullSafe(F.lag(place).over(order))).where("not same")
    told = moved.withColumn("until", F.lead("since").over(order)).select("link_id", "config_id", "lat", "lon", "since", "until")
    first = told.groupBy("link_id").agg(F.min("since").alias("until"))
    listed = sensor_locations(config).join(first, "link_id", "left").select(
        "link_id", newest.alias("config_id"), "lat", "lon", F.lit(None).cast("long").alias("since"), "until")
    return listed.unionByName(told)


def located_readings_as_of(messages: DataFrame, config: DataFrame) -> DataFrame:
    """Each healthy reading where its sensor stood when it measured, by ``location_versions``.

    When a reading arrives doesn't matter. The versions are broadcast if they are small; readings then stay where they are.
    """
    versions = location_versions(messages, config)
    at = F.col("date_and_time")
    valid = (F.col("since").isNull() | (at >= F.col("since"))) & (F.col("until").isNull() | (at < F.col("until")))
    return healthy(sensor_readings(messages)).join(broadcast_if_small(versions), "link_id").where(valid).select(
        "partition", "offset", "link_id", "config_id", "lat", "lon", "date_and_time", "speed")


def unlocated_readings(messages: DataFrame, config: DataFrame) -> DataFrame:
    """Per link_id without a current location: healthy readings, first and last arrival,
    and whether any older version lists it."""
    readings = healthy(sensor_readings(messages))
    unlocated = readings.join(broadcast_if_small(located_ids(config)), "link_id", "left_anti")
    per = unlocated.groupBy("link_id").agg(
        F.count("*").alias("readings"), F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"))
    newest = config.select(F.max("config_id")).scalar()
    older = config.where(F.col("config_id") < newest).select("link_id").distinct().withColumn("__old", F.lit(True))
    return (per.join(broadcast_if_small(older), "link_id", "left")
            .select("link_id", "readings", "first_arrival", "last_arrival",
                    F.coalesce(F.col("__old"), F.lit(False)).alias("in_older_version")))


def reading_status_profile(messages: DataFrame) -> DataFrame:
    """Readings per (link_id, status exactly as sent)."""
    return sensor_readings(messages).groupBy("link_id", "link_status").agg(F.count("*").alias("readings"))


def top_talkers(messages: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` link ids with most readings (any status); ties to the smaller id.

    Counts are pre-aggregated per link_id (partial aggregation before the
    shuffle); only the per-id counts reach the final top-n.
    """
    counts = sensor_readings(messages).groupBy("link_id").agg(F.count("*").alias("readings"))
    top = counts.orderBy(F.col("readings").desc(), F.col("link_id").asc()).limit(n)
    w = Window.orderBy(F.col("readings").desc(), F.col("link_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "link_id", "readings")


def speed_outliers(messages: DataFrame, max_speed: float = 120.0) -> DataFrame:
    """Healthy readings whose speed is NaN, negative or above ``max_speed``."""
    s = F.col("speed")
    kind = (F.when(F.isnan(s), "nan").when(s < 0, "negative").when(s > max_speed, "too_high"))
    return (healthy(sensor_readings(messages))
            .select("partition", "offset", "link_id", "speed", kind.alias("kind"))
            .where(F.col("kind").isNotNull()))


def late_readings(messages: DataFrame, max_lag: int = 60, bucket_seconds: int = 60) -> DataFrame:
    """Readings that arrive more than ``max_lag`` s after measurement, or out of order.

    Out of order: an earlier reading of the same link_id, in (timestamp,
    partition, offset) order, has a larger measurement time. The running
    maximum is split so that no task holds a link's whole history: arrivals
    are cut into ``bucket_seconds`` buckets, the maximum is run inside each
    (link, bucket), and the maximum of all earlier buckets is carried in from
    a small per-bucket table. A detector sending a third of all rows is thus
    spread over its buckets. Both steps read the decoded readings from the shared
    folder, so the feed is decoded once.
    """
    readings = staged(sensor_readings(messages).select(
        "partition", "offset", "link_id", "date_and_time", "timestamp", "batch_id",
        F.floor(F.col("batch_id") / bucket_seconds).alias("bucket")), "late_readings")
    per_bucket = readings.groupBy("link_id", "bucket").agg(F.max("date_and_time").alias("bucket_max"))
    carry = per_bucket.select("link_id", "bucket", F.max("bucket_max").over(
        Window.partitionBy("link_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("carry"))
    within = (Window.partitionBy("link_id", "bucket").orderBy("timestamp", "partition", "offset")
              .rowsBetween(Window.unboundedPreceding, -1))
    earlier = F.greatest(F.max("date_and_time").over(within), F.col("carry"))
    lag = (F.col("batch_id") - F.col("date_and_time"))
    flagged = readings.join(carry, ["link_id", "bucket"], "left").select(
        "partition", "offset", "link_id", "date_and_time", "timestamp", lag.alias("lag"),
        F.coalesce(earlier > F.col("date_and_time"), F.lit(False)).alias("out_of_order"))
    return flagged.where((F.col("lag") > max_lag) | F.col("out_of_order"))


def sensor_outages(messages: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Gaps longer than ``gap_seconds`` between consecutive healthy arrivals of a link.

    Arrivals are first reduced to the first and last arrival per (link,
    second): a gap longer than a second can only run from one second's last
    arrival to a later second's first, so a busy detector costs one row per
    second before the ordering step.
    """
    per_second = (healthy(sensor_readings(messages, distinct=False))
                  .groupBy("link_id", "batch_id")
                  .agg(F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")))
    w = Window.partitionBy("link_id").orderBy("batch_id")
    nxt = per_second.withColumn("gap_end", F.lead("first_ts").over(w))
    secs = (F.unix_micros("gap_end") - F.unix_micros("last_ts")) / 1e6
    return (nxt.where(F.col("gap_end").isNotNull())
            .select("link_id", F.col("last_ts").alias("gap_start"), "gap_end", secs.alias("gap_seconds"))
            .where(F.col("gap_seconds") > gap_seconds))


def stale_sensors(messages: DataFrame, config: DataFrame, silence: int = 300) -> DataFrame:
    """Current sensors whose last healthy arrival is older than ``silence`` s before the feed's end.

    The end is the latest arrival among all readings (any status).
    """
    readings = sensor_readings(messages, distinct=False)
    end = readings.select(F.max("timestamp")).scalar()
    last = healthy(readings).groupBy("link_id").agg(F.max("timestamp").alias("last_arrival"))
    sensors = located_ids(config)
    joined = sensors.join(last, "link_id", "left")
    secs = (F.unix_micros(end) - F.unix_micros("last_arrival")) / 1e6
    return (joined.select("link_id", "last_arrival", secs.alias("silent_seconds"))
            .where(F.col("last_arrival").isNull() | (F.col("silent_seconds") > silence)))


def sensor_health_daily(messages: DataFrame, topic: str = feeds.HIGHWAY_REALTIME) -> DataFrame:
    """Per sensor and UTC day of arrival: messages, decodable readings and readings by status.

    A message that does not decode is attributed to the sensor named by its
    key (ASCII digits of the link id); messages with neither are left out.
    Statuses are grouped as sent: exactly 'OK' (healthy), 'Failed',
    'Disabled', 'Stale', and everything else. One grouped aggregation, partial
    before the shuffle.
    """
    from ..functions.timefmt import floor_time

    flagged = decoded_messages(messages, topic, avro.SENSOR_READING,
                               columns=("key", "partition", "offset", "timestamp"), decoded_col="decoded")
    link = F.coalesce(F.col("link_id"), F.col("key").cast("string").try_cast("int"))
    status = F.col("link_status")
    ok = F.col("decoded")
    per = (flagged.select(link.alias("link_id"), floor_time("timestamp", 86400).alias("day_start"), ok.alias("ok"),
                          status.alias("status"))
           .where(F.col("link_id").isNotNull())
           .groupBy("link_id", "day_start")
           .agg(F.count("*").alias("messages"),
                F.count(F.when(F.col("ok"), 1)).alias("decoded"),
                F.count(F.when(F.col("ok") & (F.col("status") == HEALTHY_STATUS), 1)).alias("healthy"),
                F.count(F.when(F.col("ok") & (F.col("status") == "Failed"), 1)).alias("failed"),
                F.count(F.when(F.col("ok") & (F.col("status") == "Disabled"), 1)).alias("disabled"),
                F.count(F.when(F.col("ok") & (F.col("status") == "Stale"), 1)).alias("stale"),
                F.count(F.when(F.col("ok") & ~F.col("status").isin(HEALTHY_STATUS, "Failed", "Disabled", "Stale"),
                               1)).alias("other")))
    return per.withColumn("healthy_share", F.col("healthy") / F.col("messages"))
