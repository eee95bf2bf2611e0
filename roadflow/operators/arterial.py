"""Arterial measurements: typing, five-minute summaries and rolling speeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefmt import floor_time

INT_MAX = 2147483647


def typed_readings(readings: DataFrame, mode: str = "lenient") -> DataFrame:
    """Healthy arterial rows coerced to (link_id INT, date_and_time epoch seconds, speed).

    The status filter runs first, so bad values in other rows never matter.
    link_id converts only when it is a run of ASCII digits that fits an INT;
    ``strict`` fails the query on any other id, ``lenient`` drops the row.
    Rows with a null speed drop in both modes.
    """
    if mode not in ("strict", "lenient"):
        raise ValueError("mode must be 'strict' or 'lenient'")
    ok = readings.where((F.col("link_status") == "OK") & F.col("speed").isNotNull())
    # \A and \z anchor the whole text: "$" would also accept a trailing newline.
    digits = F.col("link_id").rlike(r"\A[0-9]+\z")
    # Leading zeros dropped first, so a zero-padded id that fits is kept and
    # long digit runs are rejected before any cast could overflow.
    significant = F.regexp_replace("link_id", r"\A0+(?=[0-9])", "")
    as_dec = F.when(digits & (F.length(significant) <= 10), significant.cast("decimal(10,0)"))
    fits = digits & as_dec.isNotNull() & (as_dec <= INT_MAX)
    link = F.when(fits, as_dec.cast("int"))
    if mode == "strict":
        link = F.when(fits, as_dec.cast("int")).otherwise(
            F.raise_error(F.concat(F.lit("link_id is not an INT: "), F.coalesce(F.col("link_id"), F.lit("null")))
                          ).cast("int"))
    out = ok.select(link.alias("link_id"), F.unix_seconds("date_and_time").alias("date_and_time"), "speed")
    return out.where(F.col("link_id").isNotNull())


def interval_summary(readings: DataFrame, seconds: int = 300) -> DataFrame:
    """Per link_id and epoch-aligned window: rows, volume, occupancy and speed.

    Healthy rows only; identical repeated rows count once; speeds below 0
    are left out of the mean.
    """
    ok = readings.where(F.col("link_status") == "OK").distinct()
    s = F.col("speed")
    return (ok.groupBy("link_id", floor_time("date_and_time", seconds).alias("window_start"))
            .agg(F.count("*").alias("rows"), F.sum("volume").cast("long").alias("volume"),
                 F.avg("occupancy").alias("occupancy"),
                 F.avg(F.when(s.isNotNull() & (s >= 0) & ~F.isnan(s), s)).alias("speed")))


def rolling_speed(readings: DataFrame, window: int = 5) -> DataFrame:
    """Each healthy measurement with the mean over it and up to window-1 earlier ones.

    One row per (link_id, date_and_time), the highest speed when several; no
    range check.
    """
    ok = readings.where((F.col("link_status") == "OK") & F.col("speed").isNotNull())
    one = ok.groupBy("link_id", "date_and_time").agg(F.max("speed").alias("speed"))
    frame = Window.partitionBy("link_id").orderBy("date_and_time").rowsBetween(-(window - 1), 0)
    return one.select("link_id", "date_and_time", F.count("*").over(frame).cast("int").alias("samples"),
                      F.avg("speed").over(frame).alias("speed"))
