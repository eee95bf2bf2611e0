"""Estimates of the speeds that silent or failed highway sensors did not report.

Most sensors share a few courses of the day: free flow, and a slow-down that some roads have strongly and others not
at all. A matrix factorisation over (sensor, minute) learns these courses from all sensors at once, so a sensor that
is silent through a jam gets the jam's course, scaled to what it reported before and after.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefmt import utc_epoch_seconds
from ..session import staged
from .analytics import link_speeds
from .inventory import sensor_locations

#: Speed of a sensor about which, and about whose minute, nothing at all is known.
FREE_FLOW = 60.0


def steadied(speeds: DataFrame, each_side: int = 2) -> DataFrame:
    """``speeds`` (link_id, minute, speed) with each speed replaced by the median of it and its sensor's nearest minutes.

    Single stuck readings such as 0 or 255 would pull a least-squares fit far off.
    """
    near = Window.partitionBy("link_id").orderBy("minute").rowsBetween(-each_side, each_side)
    ordered = F.sort_array(F.collect_list("speed").over(near))
    n = F.size("ordered")
    middle = (F.get("ordered", F.floor((n - 1) / 2).cast("int")) + F.get("ordered", F.floor(n / 2).cast("int"))) / 2
    return speeds.withColumn("ordered", ordered).select("link_id", "minute", middle.alias("speed"))


def all_speeds(messages: DataFrame, config: DataFrame, start: str, minutes: int = 60, hidden: Column | None = None) -> DataFrame:
    """A speed for every located sensor in each of the ``minutes`` from ``start`` (UTC text): sensorId, lat, lon,
    window_start, speed, estimated, estimate.

    ``speed`` is the mean of the sensor's readings where it has any, else the estimate; ``estimated`` marks the latter.
    ``hidden``, a condition on link_id and minute (minutes since the epoch), names known speeds to leave out of all
    estimates and to estimate as well, which shows how good the estimates are. Sensors never heard get the minute's
    mean speed.
    """
    from pyspark.ml.recommendation import ALS

    first = utc_epoch_seconds(start) // 60
    hidden = F.coalesce(hidden, F.lit(False)) if hidden is not None else F.lit(False)
    known = staged(link_speeds(messages, config, 60).select(
        "link_id", F.floor(F.unix_seconds("window_start") / 60).alias("minute"), F.col("avg_speed").alias("speed"))
        .where(F.col("minute").between(first, first + minutes - 1)), "minute_speeds")
    usable = staged(steadied(known.where(~hidden & (F.col("speed") < float("inf")))), "minute_speeds")

    grid = sensor_locations(config).select(
        "link_id", "lat", "lon", F.explode(F.sequence(F.lit(first), F.lit(first + minutes - 1))).alias("minute"))
    wanted = grid.join(known, ["link_id", "minute"], "left").withColumn("hidden", hidden)
    typical = usable.groupBy("minute").agg(F.avg("speed").alias("typical"))  # one row per minute
    wanted = wanted.join(F.broadcast(typical), "minute", "left").withColumn("at", (F.col("minute") - first).cast("int"))
    if usable.isEmpty():
        scored = wanted.withColumn("prediction", F.lit(None).cast("float"))
    else:
        courses = ALS(userCol="link_id", itemCol="at", ratingCol="speed", rank=2, regParam=0.02, maxIter=15, seed=7)
        scored = courses.fit(usable.withColumn("at", (F.col("minute") - first).cast("int"))).transform(wanted)
    guess = F.greatest(F.lit(0.0), F.coalesce(F.nanvl(F.col("prediction").cast("double"), F.lit(None).cast("double")), "typical", F.lit(FREE_FLOW)))
    missing = F.col("speed").isNull()
    return scored.select(
        F.col("link_id").alias("sensorId"), "lat", "lon", F.timestamp_seconds(F.col("minute") * 60).alias("window_start"),
        F.coalesce("speed", guess).alias("speed"), missing.alias("estimated"), F.when(missing | F.col("hidden"), guess).alias("estimate"))
