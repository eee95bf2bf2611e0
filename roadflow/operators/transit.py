"""Bus feeds: delays per route, latest bus status and the route inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import avro
from ..functions.timefmt import floor_epoch
from ..sources import feeds
from .joins import broadcast_if_small
from .readings import decoded_messages


def bus_reports(messages: DataFrame, distinct: bool = True) -> DataFrame:
    """Decodable bus reports: partition, offset, timestamp, bus_id, route_id, date_and_time, delay."""
    return decoded_messages(messages, feeds.BUS_REALTIME, avro.BUS_REALTIME, distinct=distinct)


def route_messages(messages: DataFrame) -> DataFrame:
    """Decodable route inventory messages: partition, offset, route_id, name, active."""
    return decoded_messages(messages, feeds.BUS_INVENTORY, avro.BUS_INVENTORY, columns=("partition", "offset"),
                            distinct=False)


def latest_routes(routes: DataFrame) -> DataFrame:
    """Per route_id, the message with the highest (partition, offset)."""
    return (routes.groupBy("route_id")
            .agg(F.max_by(F.struct("name", "active"), F.struct("partition", "offset")).alias("r"))
            .select("route_id", "r.name", "r.active"))


def route_delays(reports: DataFrame, seconds: int = 600) -> DataFrame:
    """Per route and epoch-aligned window of report time: reports, buses, mean and max delay."""
    return (reports.groupBy("route_id", floor_epoch("date_and_time", seconds).alias("window_start"))
            .agg(F.count("*").alias("reports"), F.count_distinct("bus_id").alias("buses"),
                 F.avg("delay").alias("avg_delay"), F.max("delay").alias("max_delay")))


def bus_latest_status(messages: DataFrame) -> DataFrame:
    """Each bus's report with the highest (partition, offset); arrival order decides."""
    reports = bus_reports(messages, distinct=False)
    return (reports.groupBy("bus_id")
            .agg(F.max_by(F.struct("route_id", "date_and_time", "delay", "timestamp"),
                          F.struct("partition", "offset")).alias("r"))
            .select("bus_id", "r.route_id", "r.date_and_time", "r.delay", "r.timestamp"))


def route_totals(reports: DataFrame, routes: DataFrame) -> DataFrame:
    """Per route: name (null without inventory), reports, buses, mean delay and null delays."""
    per = reports.groupBy("route_id").agg(
        F.count("*").alias("reports"), F.count_distinct("bus_id").alias("buses"),
        F.avg("delay").alias("avg_delay"), F.count(F.when(F.col("delay").isNull(), 1)).alias("null_delays"))
    names = broadcast_if_small(routes.select("route_id", "name"))
    return per.join(names, "route_id", "left").select(
        "route_id", "name", "reports", "buses", "avg_delay", "null_delays")


def merge_routes(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge route messages into a route table keyed by route_id.

    Rows carry the (partition, offset) of the message they came from; a row is
    replaced only by a message with a higher one, so an older message never
    overwrites a newer one and merging the same messages twice changes nothing.
    """
    cols = ["route_id", "name", "active", "partition", "offset"]
    both = incoming.select(*cols) if current is None else current.select(*cols).unionByName(incoming.select(*cols))
    return (both.groupBy("route_id")
            .agg(F.max_by(F.struct("name", "active", "partition", "offset"),
                          F.struct("partition", "offset")).alias("r"))
            .select("route_id", "r.name", "r.active", "r.partition", "r.offset"))
