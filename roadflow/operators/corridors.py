"""Street corridors on the arterial network, answered for a whole table of requests.

A request names a street (``onstreet``) and two cross streets. Its endpoints
are where the street meets each cross street in the newest arterial
configuration; names match exactly, case and spaces included, and (A, B) is
not (B, A). When several sensors sit at one intersection the endpoint is the
row with the lowest (link_id as text, lat, lon), so both coordinates come from
one row. An unresolved request gives no rows.

Members of a corridor are the newest rows on the same street whose latitude
lies between the endpoints' latitudes *or* whose longitude lies between their
longitudes (inclusive): a cross shape, not a box. The stricter box rule is
available too.

Every step is a join on street names; requests and intersections are
dimension-sized and broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import bearing, compass_code, haversine_km
from .inventory import latest_config
from .joins import broadcast_if_small


KM_PER_MILE = 1.609344


def located_rows(config: DataFrame) -> DataFrame:
    """Newest-version arterial rows with both coordinates."""
    return latest_config(config).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def first_sensor_at_intersection(config: DataFrame) -> DataFrame:
    """One row per (onstreet, fromstreet): the lowest (link_id as text, lat, lon).

    ``min`` of a struct compares field by field, so this is a plain
    (partially pre-aggregated) group-by, not a sort of each group.
    """
    rows = located_rows(config).where(F.col("fromstreet").isNotNull())
    return (rows.groupBy("onstreet", "fromstreet")
            .agg(F.min(F.struct(F.col("link_id").cast("string").alias("link_id"), "lat", "lon")).alias("p"))
            .select("onstreet", "fromstreet", "p.link_id", "p.lat", "p.lon"))


def intersection_points(requests: DataFrame, config: DataFrame) -> DataFrame:
    """Per request and resolved endpoint (1 = from_street, 2 = to_street): lat, lon."""
    points = broadcast_if_small(first_sensor_at_intersection(config))
    ends = requests.select("request_id", "onstreet", F.lit(1).alias("endpoint"), F.col("from_street").alias("cross")
                           ).unionByName(
        requests.select("request_id", "onstreet", F.lit(2).alias("endpoint"), F.col("to_street").alias("cross")))
    return (ends.join(points, (ends.onstreet == points.onstreet) & (ends.cross == points.fromstreet), "inner")
            .select("request_id", F.col("endpoint").cast("int"), "lat", "lon"))


def corridor_ends(requests: DataFrame, config: DataFrame) -> DataFrame:
    """Resolved requests with both endpoints, bearing, direction and bounds."""
    points = broadcast_if_small(first_sensor_at_intersection(config))
    p1 = points.select(F.col("onstreet").alias("s1"), F.col("fromstreet").alias("x1"),
                       F.col("lat").alias("lat1"), F.col("lon").alias("lon1"))
    p2 = points.select(F.col("onstreet").alias("s2"), F.col("fromstreet").alias("x2"),
                       F.col("lat").alias("lat2"), F.col("lon").alias("lon2"))
    r = requests.select("request_id", "onstreet", "from_street", "to_street")
    ends = (r.join(p1, (r.onstreet == p1.s1) & (r.from_street == p1.x1), "inner")
            .join(p2, (r.onstreet == p2.s2) & (r.to_street == p2.x2), "inner"))
    deg = bearing("lat1", "lon1", "lat2", "lon2")
    return ends.select(
        "request_id", "onstreet", "lat1", "lon1", "lat2", "lon2", deg.alias("bearing"),
        compass_code(deg).alias("direction"),
        F.least("lat1", "lat2").alias("min_lat"), F.greatest("lat1", "lat2").alias("max_lat"),
        F.least("lon1", "lon2").alias("min_lon"), F.greatest("lon1", "lon2").alias("max_lon"))


def corridor_sensors(requests: DataFrame, config: DataFrame, rule: str = "either") -> DataFrame:
    """Member rows of each resolved corridor, repeats of identical rows kept.

    rule ``either`` (default): lat within the bounds or lon within the bounds;
    ``box``: both. Columns: request_id, link_id, lat, lon, in_lat, in_lon.
    """
    if rule not in ("either", "box"):
        raise ValueError("rule must be 'either' or 'box'")
    ends = broadcast_if_small(corridor_ends(requests, config))
    rows = located_rows(config).select(F.col("onstreet").alias("street"),
                                       F.col("link_id").cast("string").alias("link_id"), "lat", "lon")
    joined = rows.join(ends, rows.street == ends.onstreet, "inner")
    in_lat = F.col("lat").between(F.col("min_lat"), F.col("max_lat"))
    in_lon = F.col("lon").between(F.col("min_lon"), F.col("max_lon"))
    cond = (in_lat | in_lon) if rule == "either" else (in_lat & in_lon)
    return joined.where(cond).select("request_id", "link_id", "lat", "lon",
                                     in_lat.alias("in_lat"), in_lon.alias("in_lon"))


def sensor_list(members: DataFrame) -> DataFrame:
    """Per request: member ids quoted, joined by ',' in ascending text order, and their count."""
    quoted = members.withColumn("__quoted", F.concat(F.lit("'"), F.col("link_id"), F.lit("'")))
    return quoted.groupBy("request_id").agg(
        F.expr("listagg(__quoted, ',') WITHIN GROUP (ORDER BY link_id)").alias("sensors"),
        F.count("*").alias("n_sensors"))


def corridor_summary(requests: DataFrame, config: DataFrame) -> DataFrame:
    """Every resolved request: endpoints, bearing, direction, member list and count."""
    ends = corridor_ends(requests, config)
    lists = sensor_list(corridor_sensors(requests, config))
    return (ends.join(lists, "request_id", "left")
            .select("request_id", "lat1", "lon1", "lat2", "lon2", "bearing", "direction",
                    "sensors", F.coalesce("n_sensors", F.lit(0)).alias("n_sensors")))


def latest_speeds(arterial_readings: DataFrame) -> DataFrame:
    """Per exact link_id: the mean healthy speed (>= 0) at its greatest measurement time."""
    ok = arterial_readings.where((F.col("link_status") == "OK") & F.col("speed").isNotNull()
                                 & (F.col("speed") >= 0) & ~F.isnan("speed"))
    last = ok.groupBy("link_id").agg(F.max("date_and_time").alias("t"))
    return (ok.join(last, (ok.link_id == last.link_id) & (ok.date_and_time == last.t), "left_semi")
            .groupBy("link_id").agg(F.avg("speed").alias("speed")))


def corridor_speeds(requests: DataFrame, config: DataFrame, arterial_readings: DataFrame) -> DataFrame:
    """Per resolved request: distinct members, how many report, and their mean latest speed."""
    ends = corridor_ends(requests, config).select("request_id")
    members = corridor_sensors(requests, config).select("request_id", "link_id").distinct()
    speeds = latest_speeds(arterial_readings)
    per = (members.join(speeds, "link_id", "left").groupBy("request_id")
           .agg(F.count("*").alias("members"), F.count("speed").alias("reporting"),
                F.avg("speed").alias("avg_speed")))
    return (ends.join(per, "request_id", "left")
            .select("request_id", F.coalesce("members", F.lit(0)).alias("members"),
                    F.coalesce("reporting", F.lit(0)).alias("reporting"), "avg_speed"))


def corridor_travel_times(requests: DataFrame, config: DataFrame, arterial_readings: DataFrame) -> DataFrame:
    """Per resolved request: length, member sensors with a speed, and the minutes that a drive along it takes.

    Members are those of the box rule. Those at one place form a stop with their mean latest speed (miles per
    hour). Stops are passed in order of distance from the first endpoint; between two of them the drive has their
    mean speed, before the first and after the last that stop's own. Without a stop the time is null.
    """
    ends = corridor_ends(requests, config).select("request_id", "lat1", "lon1", haversine_km("lat1", "lon1", "lat2", "lon2").alias("length_km"))
    speeds = latest_speeds(arterial_readings.where((F.col("speed") > 0) & (F.col("speed") < float("inf"))))
    heard = (corridor_sensors(requests, config, "box").select("request_id", "link_id", "lat", "lon").distinct()
             .join(speeds, "link_id"))
    stops = (heard.groupBy("request_id", "lat", "lon").agg(F.avg("speed").alias("speed")).join(ends, "request_id")
             .withColumn("km", haversine_km("lat1", "lon1", "lat", "lon")))
    order = Window.partitionBy("request_id").orderBy("km", "lat", "lon")
    before = F.lag("km").over(order)
    hours = (F.when(before.isNull(), F.col("km") / F.col("speed")).otherwise(2 * (F.col("km") - before) / (F.col("speed") + F.lag("speed").over(order)))
             + F.when(F.lead("km").over(order).isNull(), F.greatest(F.col("length_km") - F.col("km"), F.lit(0.0)) / F.col("speed")).otherwise(0.0))
    minutes = (stops.select("request_id", (hours * 60 / KM_PER_MILE).alias("minutes")).groupBy("request_id")
               .agg(F.sum("minutes").alias("travel_minutes")))
    sensors = heard.groupBy("request_id").agg(F.count_distinct("link_id").alias("sensors"))
    return (ends.join(sensors, "request_id", "left").join(minutes, "request_id", "left")
            .select("request_id", "length_km", F.coalesce("sensors", F.lit(0)).alias("sensors"), "travel_minutes"))


def street_name_variants(config: DataFrame) -> DataFrame:
    """Normalised street names (trimmed, inner white space collapsed, upper case)
    having two or more raw spellings, across all versions and both name columns."""
    names = config.select(F.col("onstreet").alias("name")).unionAll(config.select(F.col("fromstreet").alias("name")))
    names = names.where(F.col("name").isNotNull())
    norm = F.upper(F.trim(F.regexp_replace("name", r"\s+", " ")))
    per_raw = names.groupBy("name").agg(F.count("*").alias("n")).withColumn("normalized", norm)
    return (per_raw.groupBy("normalized")
            .agg(F.array_sort(F.collect_list("name")).alias("variants"), F.sum("n").alias("rows"))
            .where(F.size("variants") >= 2))
