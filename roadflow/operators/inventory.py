"""Versioned sensor inventories: current version, locations and changes.

An inventory holds many ``config_id`` versions; the current one is the single
largest ``config_id`` of the whole table (not per sensor). A sensor found only
in older versions is not current.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .joins import broadcast_if_small

HIGHWAY_COLUMNS = ("config_id", "agency", "city", "link_type", "link_id", "onstreet", "fromstreet",
                   "tostreet", "direction", "postmile", "lanes", "link_length", "updated_at", "lat", "lon")
SENSOR = ("link_id", "lat", "lon")


def newest_version(config: DataFrame) -> Column:
    """The table-wide largest config_id, as a scalar subquery column."""
    return config.select(F.max("config_id")).scalar()


def config_version(config: DataFrame, inventory: str) -> DataFrame:
    """One row: the inventory's name and its newest config_id."""
    return config.agg(F.max("config_id").cast("int").alias("config_id")).select(
        F.lit(inventory).alias("inventory"), "config_id")


def latest_config(config: DataFrame) -> DataFrame:
    """Rows of the newest version, all columns unchanged, repeats kept.

    The maximum is taken over the whole table before any other filter, so a
    later filter (say, on a street) never changes which version is current.
    """
    return config.where(F.col("config_id") == newest_version(config))


def by_ordinal(config: DataFrame, link_id: int = 4, lat: int = 13, lon: int = 14) -> DataFrame:
    """Name the sensor columns of a table whose readers address them by position."""
    cols = config.columns
    return config.select(F.col(cols[link_id]).alias("link_id"), F.col(cols[lat]).alias("lat"),
                         F.col(cols[lon]).alias("lon"), *[c for c in cols if c in ("config_id",)])


def sensor_locations(config: DataFrame) -> DataFrame:
    """Distinct (link_id, lat, lon) of the newest version, all three non-null.

    An id listed at two places gives two rows; identical rows collapse.
    """
    return (latest_config(config)
            .where(F.col("link_id").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .select(*SENSOR).distinct())


def located_ids(config: DataFrame) -> DataFrame:
    """Distinct link_ids that have a location in the newest version."""
    return sensor_locations(config).select("link_id").distinct()


def config_changes(config: DataFrame) -> DataFrame:
    """Compare the two newest versions: added, retired, moved or unchanged per link_id."""
    versions = config.select("config_id").distinct()
    new_v = versions.select(F.max("config_id")).scalar()
    old_v = versions.where(F.col("config_id") < new_v).select(F.max("config_id")).scalar()
    rows = config.where((F.col("config_id") == new_v) | (F.col("config_id") == old_v)).select(
        F.col("link_id"), (F.col("config_id") == new_v).alias("is_new"),
        F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), F.struct("lat", "lon")).alias("loc"))
    per = rows.groupBy("link_id").agg(
        F.max(F.when(~F.col("is_new"), 1)).isNotNull().alias("in_old"),
        F.max(F.when(F.col("is_new"), 1)).isNotNull().alias("in_new"),
        F.array_sort(F.collect_set(F.when(~F.col("is_new"), F.col("loc")))).alias("old_set"),
        F.array_sort(F.collect_set(F.when(F.col("is_new"), F.col("loc")))).alias("new_set"),
    )
    change = (F.when(~F.col("in_old"), "added").when(~F.col("in_new"), "retired")
              .when(F.col("old_set") != F.col("new_set"), "moved").otherwise("unchanged"))
    return per.select(F.col("link_id").cast("int"), change.alias("change"),
                      F.size("old_set").cast("int").alias("old_locations"),
                      F.size("new_set").cast("int").alias("new_locations"))


def duplicate_sensor_locations(config: DataFrame) -> DataFrame:
    """Ids listed at more than one distinct place in the newest version."""
    latest = latest_config(config)
    loc = F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), F.struct("lat", "lon"))
    return (latest.groupBy("link_id")
            .agg(F.count_distinct(loc).cast("int").alias("locations"), F.count("*").cast("int").alias("rows"))
            .where(F.col("locations") > 1))


def sensor_location_history(config: DataFrame) -> DataFrame:
    """Per (link_id, lat, lon): first and last version holding it and how many versions."""
    newest = newest_version(config)
    return (config.where(F.col("link_id").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .groupBy(*SENSOR)
            .agg(F.min("config_id").cast("int").alias("first_version"),
                 F.max("config_id").cast("int").alias("last_version"),
                 F.count_distinct("config_id").cast("int").alias("versions"))
            .withColumn("current", F.col("last_version") == newest))


def upsert_inventory(config: DataFrame, messages: DataFrame) -> DataFrame:
    """Merge decoded inventory messages (config_id, link_id, lat, lon, partition, offset).

    For each (config_id, link_id) the message with the highest (partition,
    offset) wins and replaces every table row of that key; other table rows
    stay as they are, repeats kept. ``source`` tells where each row came from.
    """
    winners = (messages.groupBy("config_id", "link_id")
               .agg(F.max_by(F.struct("lat", "lon"), F.struct("partition", "offset")).alias("w"))
               .select("config_id", "link_id", "w.lat", "w.lon", F.lit("message").alias("source")))
    keys = winners.select("config_id", "link_id")
    kept = (config.select("config_id", "link_id", "lat", "lon")
            .join(broadcast_if_small(keys), ["config_id", "link_id"], "left_anti")
            .withColumn("source", F.lit("table")))
    return kept.unionByName(winners)
