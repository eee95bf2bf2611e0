"""Late, malformed and repeated input must neither be lost nor stop a job. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from roadflow.functions import avro
from roadflow.functions.timefmt import epoch_text, floor_epoch
from roadflow.operators.components import connected_components


def test_a_huge_declared_length_is_malformed(spark):
    length = b"\xfe" + b"\xff" * 8 + b"\x01"  # 2 ** 63 - 1 as a zig-zag varint
    rows = spark.createDataFrame([(1, bytearray(b"\x02")), (2, bytearray(b"\x02" + length + b"OK"))], "id int, value binary").coalesce(1)
    got = avro.decode_payloads(rows, avro.SENSOR_READING, mode="permissive", decoded_col="ok")
    assert [r.ok for r in got.orderBy("id").collect()] == [False, False]


def test_absurd_times_are_null(spark):
    row = spark.range(1).select(epoch_text(F.lit(10**13)).alias("a"), floor_epoch(F.lit(10**13), 60).alias("b"), epoch_text(F.lit(0)).alias("c")).first()
    assert (row.a, row.b, row.c) == (None, None, "1970-01-01 00:00:00")


def test_a_long_chain_is_one_component(spark):
    links = spark.range(600).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = connected_components(links.union(spark.createDataFrame([(1000, 1001), (1001, None)], "a long, b long")))
    assert {(r.component, r["count"]) for r in got.groupBy("component").count().collect()} == {(0, 601), (1000, 2)}
