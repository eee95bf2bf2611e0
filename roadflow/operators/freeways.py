"""Freeways as lines of detectors: traffic queues, how they develop, and detectors that disagree with their neighbours.

A place is a postmile of one freeway direction in the newest inventory. Detectors are put in order by postmile,
within one direction (and one time window), so no ordering step holds more rows than a freeway has detectors.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefmt import floor_epoch, representable
from ..session import staged
from .analytics import link_speeds, measured_once
from .components import connected_components
from .inventory import latest_config
from .joins import broadcast_if_small

LINE = ("onstreet", "direction")


def _finite(speed: str) -> Column:
    return F.abs(speed) < float("inf")  # false for NaN, which Spark orders above infinity


def place_speeds(messages: DataFrame, config: DataFrame, seconds: int = 300) -> DataFrame:
    """Each place's mean speed per window of measurement time in which a detector there reported.

    A reading counts once at a place, however many inventory rows its detector has there. Speeds are summed per
    detector and window first, so a detector that reports all the time doesn't gather in one task.
    """
    places = latest_config(config).where("onstreet is not null and postmile is not null").select("link_id", *LINE, "postmile").distinct()
    once = measured_once(messages).where(_finite("speed") & representable("date_and_time").isNotNull())
    sums = once.groupBy("link_id", floor_epoch("date_and_time", seconds).alias("window_start")).agg(
        F.sum("speed").alias("total"), F.count("*").alias("n"))
    return (sums.join(broadcast_if_small(places), "link_id").groupBy(*LINE, "postmile", "window_start")
            .agg(F.round(F.sum("total") / F.sum("n"), 6).alias("speed")))


def freeway_queues(messages: DataFrame, config: DataFrame, threshold: float = 35.0, seconds: int = 300) -> DataFrame:
    """Queues: longest unbroken runs of places slower than ``threshold`` along a freeway direction, per window.

    Places that report nothing in the window are passed over. A null direction is a direction of its own.
    """
    speeds = place_speeds(messages, config, seconds)
    along = Window.partitionBy(*LINE, "window_start").orderBy("postmile")
    flowing_before = F.count(F.when(F.col("speed") >= threshold, 1)).over(along)  # alike for all places of one queue
    return (speeds.withColumn("queue", flowing_before).where(F.col("speed") < threshold)
            .groupBy(*LINE, "window_start", "queue")
            .agg(F.min("postmile").alias("start_postmile"), F.max("postmile").alias("end_postmile"),
                 F.count("*").alias("places"), F.min("speed").alias("min_speed")).drop("queue"))


def congestion_events(queues: DataFrame, seconds: int = 300) -> DataFrame:
    """Queues followed through time: those of successive windows that touch belong to one event.

    An event can split and merge again; max_miles is the greatest length it had in any window.
    """
    q = staged(queues.withColumn("id", F.monotonically_increasing_id()), "congestion")
    later = q.select("id", *LINE, "window_start", "start_postmile", "end_postmile").toDF(
        "b", "street", "way", "window", "first", "last")
    touching = q.join(later, (F.col("onstreet") == F.col("street")) & F.col("direction").eqNullSafe(F.col("way"))
                      & (F.col("window") == F.timestamp_seconds(F.unix_seconds("window_start") + seconds))
                      & (F.col("first") <= F.col("end_postmile")) & (F.col("last") >= F.col("start_postmile")))
    events = connected_components(touching.select(F.col("id").alias("a"), "b")).toDF("id", "event")
    per_window = (q.join(events, "id", "left").groupBy(F.coalesce("event", "id").alias("event"), *LINE, "window_start")
                  .agg(F.min("start_postmile").alias("start_postmile"), F.max("end_postmile").alias("end_postmile"), F.count("*").alias("queues"),
                       F.sum(F.col("end_postmile") - F.col("start_postmile")).alias("miles"), F.min("min_speed").alias("min_speed")))
    return per_window.groupBy("event", *LINE).agg(
        F.min("window_start").alias("first_window"), F.min_by("start_postmile", "window_start").alias("first_postmile"),
        F.max("window_start").alias("last_window"), F.min("start_postmile").alias("start_postmile"), F.max("end_postmile").alias("end_postmile"),
        F.sum("queues").alias("queues"), F.max("miles").alias("max_miles"), F.min("min_speed").alias("min_speed")).drop("event")


def line_ends(config: DataFrame) -> DataFrame:
    """Each freeway direction's first and last postmile, and whether its traffic runs towards larger ones.

    It does unless the last located place lies less far in the direction's name than the first: 'North', 'South',
    'East' or 'West'. Other directions are left out.
    """
    far = F.expr("case direction when 'North' then lat when 'South' then -lat when 'East' then lon when 'West' then -lon end")
    rows = latest_config(config).where("onstreet is not null and postmile is not null and direction in ('North', 'South', 'East', 'West')")
    spots = rows.select(*LINE, "postmile", F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), F.struct("lat", "lon")).alias("spot"), far.alias("far"))
    places = spots.distinct().groupBy(*LINE, "postmile").agg(F.avg(F.when(F.col("spot").isNotNull(), F.col("far"))).alias("far"))
    located = F.when(F.col("far").isNotNull(), F.col("postmile"))
    return places.groupBy(*LINE).agg(
        F.min("postmile").alias("low"), F.max("postmile").alias("high"),
        F.coalesce(F.max_by("far", located) >= F.min_by("far", located), F.lit(True)).alias("upwards"))


def advance(at: float, end: float, left: float, miles: list[float], speeds: list[float]) -> tuple[float, float | None]:
    """Drive from ``at`` towards ``end`` for ``left`` seconds: the position then, and the seconds left on arrival (else None).

    ``miles`` are the places with a speed in miles per hour, in driving order. The nearest one counts, at equal
    distance the one ahead.
    """
    borders = [(a + b) / 2 for a, b in zip(miles, miles[1:])]
    for k in range(bisect_right(borders, at), len(miles)):
        stop = min(end, borders[k]) if k < len(borders) else end
        need = (stop - at) / speeds[k] * 3600 if speeds[k] > 0 else float("inf") if stop > at else 0.0
        if need > left:
            return min(stop, at + speeds[k] * left / 3600), None
        at, left = stop, left - need
        if at >= end:
            break
    return at, left


def _drives(seconds: int):
    """Departures with their minutes until arrival, from rows in the order of freeway direction and window.

    Only the trips still under way are remembered from one window to the next.
    """
    def drives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line, window, trips = None, None, []
        for batch in batches:
            done = []
            for r in batch.to_pylist():
                here = r["onstreet"], r["direction"]
                if here != line or r["window"] != window + seconds:  # nothing is known of the window that these trips go on in
                    done += [(*line, departure, miles, None) for departure, miles, _ in trips]
                    trips = []
                line, window = here, r["window"]
                ahead = 1 if r["upwards"] else -1
                places = sorted((ahead * p["postmile"], p["speed"]) for p in r["places"])
                start, end = sorted((ahead * r["low"], ahead * r["high"]))
                trips.append((window, end - start, start))
                moved = [(departure, miles, *advance(at, end, seconds, *map(list, zip(*places)))) for departure, miles, at in trips]
                done += [(*line, departure, miles, (window + seconds - left - departure) / 60) for departure, miles, _, left in moved if left is not None]
                trips = [trip for *trip, left in moved if left is None]
            yield _drive_rows(done)
        yield _drive_rows([(*line, departure, miles, None) for departure, miles, _ in trips])
    return drives


def _drive_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ((),) * 5
    types = pa.string(), pa.string(), pa.int64(), pa.float64(), pa.float64()
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["onstreet", "direction", "departure", "miles", "minutes"])


def freeway_travel_times(messages: DataFrame, config: DataFrame, seconds: int = 300) -> DataFrame:
    """Minutes for a drive along the whole of each freeway direction, for a departure at the start of every window.

    Speeds change on the way: at any moment the nearest place that has a speed in that moment's window counts, and
    where it is 0 the drive waits. ``minutes`` is null if the trip is still under way when a window without any speed
    begins. A freeway direction has one row per window here, so its whole history passes through one task as a stream.
    """
    windows = place_speeds(messages, config, seconds).groupBy(*LINE, F.unix_seconds("window_start").alias("window")).agg(
        F.collect_list(F.struct("postmile", "speed")).alias("places"))
    rows = windows.join(broadcast_if_small(line_ends(config)), [*LINE]).repartition(*LINE).sortWithinPartitions(*LINE, "window")
    return (rows.mapInArrow(_drives(seconds), "onstreet string, direction string, departure long, miles double, minutes double")
            .withColumn("departure", F.timestamp_seconds("departure")))


def neighbours(config: DataFrame) -> DataFrame:
    """Each place of a detector with the detectors next to it on both sides: link_id, LINE, postmile, neighbour.

    A side's neighbours are all other detectors at the nearest postmile that has one; each counts once. Where the
    nearest postmile has only the detector itself (``only``), the one beyond its whole run of such postmiles counts.
    """
    places = staged(latest_config(config).select("link_id", *LINE, "postmile").dropna().distinct(), "neighbours")
    miles = places.groupBy(*LINE, "postmile").agg(F.when(F.count("*") == 1, F.min("link_id")).alias("only"))
    sides = None
    for order in (F.asc("postmile"), F.desc("postmile")):
        along = Window.partitionBy(*LINE).orderBy(order)
        starts = F.coalesce(F.col("only") != F.lag("only").over(along), F.lit(True))
        runs = (miles.withColumn("start", F.when(starts, F.struct(F.lag("postmile").over(along).alias("before"))))
                .withColumn("beyond", F.last("start", ignorenulls=True).over(along)["before"]))
        before = runs.select(*LINE, "postmile", F.lag("postmile").over(along).alias("near"), F.lag("only").over(along).alias("near_only"),
                             F.lag("beyond").over(along).alias("far"))
        side = places.join(before, [*LINE, "postmile"]).select(
            "link_id", *LINE, "postmile", F.when(F.col("near_only") == F.col("link_id"), F.col("far")).otherwise(F.col("near")).alias("next"))
        sides = side if sides is None else sides.union(side)
    there = places.select(F.col("link_id").alias("neighbour"), *LINE, F.col("postmile").alias("next"))
    return (sides.join(there, [*LINE, "next"]).where("neighbour <> link_id")
            .select("link_id", *LINE, "postmile", "neighbour").distinct())


def detector_neighbour_check(messages: DataFrame, config: DataFrame) -> DataFrame:
    """How far each detector's speeds are from those of its neighbours on the freeway, minute by minute.

    A detector that reports OK but measures wrongly shows a large mean difference. Only minutes in which the
    detector and a neighbour report count.
    """
    speeds = staged(link_speeds(messages, config, 60).where(_finite("avg_speed")).select("link_id", "window_start", "avg_speed"), "neighbours")
    near = speeds.select(F.col("link_id").alias("neighbour"), "window_start", F.col("avg_speed").alias("near_speed"))
    place = ["link_id", *LINE, "postmile"]
    around = (near.join(broadcast_if_small(neighbours(config)), "neighbour")
              .groupBy(*place, "window_start").agg(F.avg("near_speed").alias("near_speed")))
    difference = F.col("avg_speed") - F.col("near_speed")
    return around.join(speeds, ["link_id", "window_start"]).groupBy(*place).agg(
        F.count("*").alias("minutes"), F.round(F.avg(difference), 6).alias("mean_difference"),
        F.round(F.avg(F.abs(difference)), 6).alias("mean_abs_difference"))
