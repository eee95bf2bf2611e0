"""Spatial and graph questions over the sensor inventories."""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_KM, haversine_km
from ..session import staged
from .components import connected_components
from .inventory import latest_config, sensor_locations


def _unit_xyz(prefix: str = "") -> list:
    """3-D coordinates in km of (lat, lon) on the sphere; straight-line (chord)
    distance between them grows with great-circle distance."""
    lat, lon = F.radians(F.col(f"{prefix}lat")), F.radians(F.col(f"{prefix}lon"))
    r = F.lit(EARTH_RADIUS_KM)
    return [(r * F.cos(lat) * F.cos(lon)).alias(f"{prefix}x"), (r * F.cos(lat) * F.sin(lon)).alias(f"{prefix}y"),
            (r * F.sin(lat)).alias(f"{prefix}z")]


def nearest_sensors(config: DataFrame, k: int = 3, first_cell_km: float = 1.0, growth: float = 4.0,
                    crowded: int = 200) -> DataFrame:
    """For every current sensor, its ``k`` nearest sensors with another link_id.

    Sensors are bucketed in a 3-D grid of cubes of side ``c`` km; each
    unresolved sensor looks at the 27 cubes around its own (an equi-join on
    cube ids, so no cross product). Any sensor outside that block is more
    than ``c`` km away in straight line, so a sensor whose k-th candidate is
    within ``c`` is final, ties included. The rest retry with larger cubes; once
    a cube spans the globe every sensor is final (with fewer than ``k`` when
    fewer exist). Where sensors are dense the first cubes are smaller than
    ``first_cell_km``, so that none holds more than ``crowded`` sensors. Rank
    ties go to the smaller (link_id, lat, lon).
    """
    pts = staged(sensor_locations(config).select("link_id", "lat", "lon", *_unit_xyz()), "nearest")
    pending = pts
    done: list[DataFrame] = []
    cell = first_cell_km
    while cell > 0.001:  # sensors within a metre of each other can't be told apart by cubes
        cubes = pts.groupBy(*(F.floor(F.col(c) / cell) for c in "xyz")).count()
        if (cubes.agg(F.max("count")).first()[0] or 0) <= crowded:
            break
        cell /= growth
    offsets = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(m).alias("m"))
                        for i in (-1, 0, 1) for j in (-1, 0, 1) for m in (-1, 0, 1)])
    while True:
        last_round = cell > 2 * EARTH_RADIUS_KM
        size = F.lit(cell)
        cand = pts.select(F.col("link_id").alias("n_id"), F.col("lat").alias("n_lat"),
                          F.col("lon").alias("n_lon"), F.col("x").alias("nx"), F.col("y").alias("ny"),
                          F.col("z").alias("nz"), F.floor(F.col("x") / size).alias("cx"),
                          F.floor(F.col("y") / size).alias("cy"), F.floor(F.col("z") / size).alias("cz"))
        q = pending.select("link_id", "lat", "lon", "x", "y", "z", F.explode(offsets).alias("o")).select(
            "link_id", "lat", "lon", "x", "y", "z",
            (F.floor(F.col("x") / size) + F.col("o.i")).alias("cx"),
            (F.floor(F.col("y") / size) + F.col("o.j")).alias("cy"),
            (F.floor(F.col("z") / size) + F.col("o.m")).alias("cz"))
        pairs = q.join(cand, ["cx", "cy", "cz"]).where(F.col("link_id") != F.col("n_id"))
        pairs = pairs.select(
            "link_id", "lat", "lon", "n_id", "n_lat", "n_lon",
            haversine_km("lat", "lon", "n_lat", "n_lon").alias("distance_km"),
            F.sqrt((F.col("x") - F.col("nx")) ** 2 + (F.col("y") - F.col("ny")) ** 2
                   + (F.col("z") - F.col("nz")) ** 2).alias("chord"))
        w = Window.partitionBy("link_id", "lat", "lon").orderBy("distance_km", "n_id", "n_lat", "n_lon")
        ranked = staged(pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k), "nearest")
        status = ranked.groupBy("link_id", "lat", "lon").agg(
            F.count("*").alias("found"), F.max("chord").alias("kth"))
        final_keys = status if last_round else status.where(
            (F.col("found") >= k) & (F.col("kth") <= cell))
        final_keys = final_keys.select("link_id", "lat", "lon")
        done.append(ranked.join(final_keys, ["link_id", "lat", "lon"], "left_semi"))
        if last_round:
            break
        pending = staged(pending.join(final_keys, ["link_id", "lat", "lon"], "left_anti"), "nearest")
        if pending.isEmpty():
            break
        cell *= growth
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out.select("link_id", "lat", "lon", F.col("rank").cast("int"), F.col("n_id").alias("neighbor_id"),
                      F.col("n_lat").alias("neighbor_lat"), F.col("n_lon").alias("neighbor_lon"),
                      "distance_km")


def street_components(config: DataFrame) -> DataFrame:
    """Connected parts of the street graph of the newest arterial configuration.

    Nodes are street names (exact text); each row links its onstreet and
    fromstreet. A part is named by the smallest street name in it.
    """
    rows = latest_config(config)
    links = rows.select(F.col("onstreet").alias("a"), F.col("fromstreet").alias("b"))
    streets = links.select(F.explode(F.array("a", "b")).alias("street")).where("street is not null").distinct()
    parts = connected_components(links).withColumnRenamed("node", "street")
    labels = streets.join(parts, "street", "left").select("street", F.coalesce("component", "street").alias("label"))
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    return labels.join(sizes, "label").select("street", F.col("label").alias("component"), "size")
