"""Payload decoding: known bytes, the Java Avro library, random records and bad payloads."""

from __future__ import annotations

import math
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadflow.functions import avro
from tests import avro_oracle, avro_writer

KNOWN = bytes.fromhex("14044f4b808290d90c0000000000404f40")


def _decode(spark, payloads, layout, mode="permissive"):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "id int, value binary")
    out = avro.decode_payloads(df, layout, mode=mode, decoded_col="ok").orderBy("id")
    return [r.asDict() for r in out.collect()]


def test_known_bytes(spark):
    row = _decode(spark, [KNOWN], avro.SENSOR_READING)[0]
    assert row["ok"] and (row["link_id"], row["link_status"], row["date_and_time"], row["speed"]) == (
        10, "OK", 1704067200, 62.5)


def test_trailing_bytes_are_ignored_and_truncation_fails(spark):
    rows = _decode(spark, [KNOWN + b"\x99\x01", KNOWN[:-1], b"", None, KNOWN[:3]], avro.SENSOR_READING)
    assert rows[0]["ok"] and rows[0]["speed"] == 62.5
    assert [r["ok"] for r in rows[1:]] == [False, False, False, False]
    assert all(r["link_id"] is None and r["speed"] is None for r in rows[1:])


def test_strict_mode_fails_on_a_bad_payload(spark):
    with pytest.raises(Exception):
        _decode(spark, [KNOWN, KNOWN[:5]], avro.SENSOR_READING, mode="strict")
    assert _decode(spark, [KNOWN], avro.SENSOR_READING, mode="strict")[0]["link_id"] == 10


@pytest.mark.parametrize("bad", [
    {"type": "record", "name": "r", "fields": [{"name": "a", "type": {"type": "array", "items": "int"}}]},
    {"type": "record", "name": "r", "fields": [{"name": "a", "type": {"type": "map", "values": "int"}}]},
    {"type": "record", "name": "r", "fields": [{"name": "a", "type": ["int", "string"]}]},
    {"type": "int"},
])
def test_unsupported_layouts_are_rejected_when_built(spark, bad):
    df = spark.createDataFrame([(b"",)], "value binary")
    with pytest.raises(avro.LayoutError):
        avro.decode_payloads(df, bad)


def test_java_avro_library_bytes(spark):
    """Encode with the Avro library bundled with Spark, decode with ours."""
    import json

    jvm = spark._jvm
    schema = jvm.org.apache.avro.Schema.Parser().parse(json.dumps(avro.BUS_REALTIME))
    writer = jvm.org.apache.avro.generic.GenericDatumWriter(schema)
    values = [(1, 7, 1772460000, 12.5), (-99999999999, -3, 0, None), (2 ** 40, 2 ** 31 - 1, -5, -0.25)]
    payloads = []
    for bus, route, t, delay in values:
        rec = jvm.org.apache.avro.generic.GenericData.Record(schema)
        rec.put("bus_id", jvm.java.lang.Long(bus))
        rec.put("route_id", jvm.java.lang.Integer(route))
        rec.put("date_and_time", jvm.java.lang.Long(t))
        rec.put("delay", None if delay is None else jvm.java.lang.Double(delay))
        out = jvm.java.io.ByteArrayOutputStream()
        enc = jvm.org.apache.avro.io.EncoderFactory.get().binaryEncoder(out, None)
        writer.write(rec, enc)
        enc.flush()
        payloads.append(bytes(out.toByteArray()))
    rows = _decode(spark, payloads, avro.BUS_REALTIME)
    assert [(r["bus_id"], r["route_id"], r["date_and_time"], r["delay"]) for r in rows] == values


RICH = {
    "type": "record", "name": "rich",
    "fields": [
        {"name": "i", "type": "int"}, {"name": "l", "type": "long"}, {"name": "f", "type": "float"},
        {"name": "d", "type": "double"}, {"name": "b", "type": "boolean"}, {"name": "s", "type": "string"},
        {"name": "raw", "type": "bytes"}, {"name": "e", "type": {"type": "enum", "name": "e", "symbols": ["A", "B", "C"]}},
        {"name": "x", "type": {"type": "fixed", "name": "x", "size": 3}},
        {"name": "u", "type": ["null", "long"]},
        {"name": "inner", "type": {"type": "record", "name": "inner", "fields": [{"name": "v", "type": "double"}]}},
    ],
}

record = st.fixed_dictionaries({
    "i": st.integers(-2 ** 31, 2 ** 31 - 1), "l": st.integers(-2 ** 63, 2 ** 63 - 1),
    "f": st.floats(width=32, allow_nan=False), "d": st.floats(allow_nan=True),
    "b": st.booleans(), "s": st.text(max_size=20), "raw": st.binary(max_size=10),
    "e": st.sampled_from(["A", "B", "C"]), "x": st.binary(min_size=3, max_size=3),
    "u": st.one_of(st.none(), st.integers(-2 ** 63, 2 ** 63 - 1)),
    "inner": st.fixed_dictionaries({"v": st.floats()}),
})


def _same(a, b):
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


@settings(max_examples=25, deadline=None)
@given(st.lists(record, min_size=1, max_size=20), st.integers(0, 30))
def test_random_records_round_trip_and_prefixes_fail(spark, records, cut):
    payloads = [avro_writer.write(RICH, r) for r in records]
    truncated = [p[:min(cut, len(p) - 1)] for p in payloads]
    rows = _decode(spark, payloads + truncated, RICH)
    for r, exp in zip(rows, records):
        assert r["ok"]
        for k in exp:
            got = r[k]
            if k == "inner":
                got = got["v"]
                assert _same(exp[k]["v"], got)
            elif k == "f":
                assert got == struct.unpack("<f", struct.pack("<f", exp[k]))[0]
            elif k in ("raw", "x"):
                assert bytes(got) == exp[k]
            else:
                assert _same(exp[k], got), (k, exp[k], got)
    for r, p in zip(rows[len(records):], truncated):
        assert r["ok"] == (avro_oracle.decode(RICH, p) is not None)
