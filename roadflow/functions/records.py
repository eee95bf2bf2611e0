"""The published speed record and its JSON form.

A record has five fields, in this order: date_and_time (text), sensorId
(integer), lat, lon and speed (numbers).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_FIELDS = ("date_and_time", "sensorId", "lat", "lon", "speed")
RECORD_SCHEMA = T.StructType([
    T.StructField("date_and_time", T.StringType()),
    T.StructField("sensorId", T.IntegerType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
])


def record_json(df_cols: list[str] | tuple[str, ...] = RECORD_FIELDS) -> Column:
    """One JSON object per row with the record's fields in order."""
    return F.to_json(F.struct(*[F.col(c) for c in df_cols]))


def records_to_json(records: DataFrame) -> DataFrame:
    """sensorId, lat, lon and the record as a JSON object."""
    return records.select("sensorId", "lat", "lon", record_json().alias("json"))


def records_from_json(texts: DataFrame, column: str = "json") -> DataFrame:
    """Parse flat JSON records; fields are found by name, missing ones are null."""
    parsed = F.from_json(F.col(column), RECORD_SCHEMA)
    return texts.select(parsed.alias("r")).select(*[F.col(f"r.{f}").alias(f) for f in RECORD_FIELDS])
