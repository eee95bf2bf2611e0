"""Decode bare Avro binary payloads into typed columns.

Each payload is one Avro datum written from byte 0: no container header and no
registry prefix. The layout (an Avro record schema, as JSON text or a dict) is
checked when the query is built; decoding then runs on the executors through
``mapInArrow``: every Arrow batch of payloads is decoded column-wise with numpy
(one vector operation per byte position of a field, never a Python loop over
rows), so the cost is a few passes over the batch's bytes.

A payload *decodes* when it is non-null and one whole datum of the layout can be
read from its first byte; trailing bytes are ignored. Reading follows the Avro
binary encoding: zig-zag varints for int (at most 5 bytes) and long (at most
10), little-endian IEEE floats and doubles, one byte 0 or 1 for booleans,
length-prefixed bytes and UTF-8 strings (kept byte for byte as sent), enum and
union indexes as varints.

Supported layouts: records (nested records become structs), null, boolean, int,
long, float, double, bytes, string, enum, fixed, and unions of null with one
other type. Arrays and maps are rejected when the query is built.

Nothing moves through ``mapInArrow`` in the optimizer, so callers filter topics
and project columns *before* decoding; those reach the parquet scan.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Layouts of the four decoded feeds, fields in wire order.
SENSOR_READING = {
    "type": "record", "name": "LoopSensorReading",
    "fields": [
        {"name": "link_id", "type": "int"},
        {"name": "link_status", "type": "string"},
        {"name": "date_and_time", "type": "long"},
        {"name": "speed", "type": "double"},
    ],
}
SENSOR_INVENTORY = {
    "type": "record", "name": "LoopSensor",
    "fields": [
        {"name": "config_id", "type": "int"},
        {"name": "link_id", "type": "int"},
        {"name": "lat", "type": "double"},
        {"name": "lon", "type": "double"},
    ],
}
BUS_REALTIME = {
    "type": "record", "name": "BusRealtime",
    "fields": [
        {"name": "bus_id", "type": "long"},
        {"name": "route_id", "type": "int"},
        {"name": "date_and_time", "type": "long"},
        {"name": "delay", "type": ["null", "double"]},
    ],
}
BUS_INVENTORY = {
    "type": "record", "name": "BusInventory",
    "fields": [
        {"name": "route_id", "type": "int"},
        {"name": "name", "type": "string"},
        {"name": "active", "type": "boolean"},
    ],
}

_PRIMITIVES = {"null", "boolean", "int", "long", "float", "double", "bytes", "string"}


class LayoutError(ValueError):
    """The layout cannot be decoded by this module."""


def _norm(schema: Any) -> Any:
    """Reduce ``{"type": "int"}`` (optionally with a logical type) to ``"int"``."""
    if isinstance(schema, dict) and schema.get("type") in _PRIMITIVES and all(
            k in ("type", "logicalType") for k in schema):
        return schema["type"]
    return schema


def _spark_type(schema: Any) -> T.DataType:
    schema = _norm(schema)
    if isinstance(schema, str):
        simple = {
            "null": T.NullType(), "boolean": T.BooleanType(), "int": T.IntegerType(),
            "long": T.LongType(), "float": T.FloatType(), "double": T.DoubleType(),
            "bytes": T.BinaryType(), "string": T.StringType(),
        }
        if schema not in simple:
            raise LayoutError(f"unsupported or named type reference {schema!r}")
        return simple[schema]
    if isinstance(schema, list):
        branches = [_norm(b) for b in schema]
        non_null = [b for b in branches if b != "null"]
        if len(non_null) != 1 or len(branches) != 2:
            raise LayoutError("only unions of null and one other type are supported")
        return _spark_type(non_null[0])
    if isinstance(schema, dict):
        kind = schema.get("type")
        if kind == "record":
            fields = schema.get("fields")
            if not fields:
                raise LayoutError("a record needs fields")
            return T.StructType([T.StructField(f["name"], _spark_type(f["type"]), True)
                                 for f in fields])
        if kind == "enum":
            if not schema.get("symbols"):
                raise LayoutError("an enum needs symbols")
            return T.StringType()
        if kind == "fixed":
            if int(schema.get("size", -1)) < 0:
                raise LayoutError("a fixed type needs a size")
            return T.BinaryType()
        raise LayoutError(f"unsupported Avro type {kind!r}")
    raise LayoutError(f"unsupported schema element {schema!r}")


def parse_layout(layout: str | dict) -> dict:
    """Accept a record schema as JSON text or a dict, and check it is decodable."""
    schema = json.loads(layout) if isinstance(layout, str) else layout
    if not isinstance(schema, dict) or schema.get("type") != "record":
        raise LayoutError("the layout must be an Avro record schema")
    _spark_type(schema)
    return schema


def layout_schema(layout: str | dict) -> T.StructType:
    """The Spark schema of the decoded fields."""
    return _spark_type(parse_layout(layout))


# --- vectorised reader (runs on executors) ------------------------------------------

class _Batch:
    """Byte buffer and per-row cursors of one Arrow batch of payloads."""

    def __init__(self, values):
        import numpy as np
        import pyarrow as pa

        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        if pa.types.is_large_binary(values.type):
            offset_type = np.int64
        else:
            offset_type = np.int32
        n = len(values)
        bufs = values.buffers()
        offsets = np.frombuffer(bufs[1], dtype=offset_type)[values.offset:values.offset + n + 1] \
            if bufs[1] is not None else np.zeros(n + 1, dtype=offset_type)
        data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None and n else np.zeros(0, np.uint8)
        # One padding byte so that gathers at masked-out positions stay in bounds.
        self.data = np.concatenate([data, np.zeros(16, dtype=np.uint8)])
        self.pos = offsets[:-1].astype(np.int64)
        self.end = offsets[1:].astype(np.int64)
        self.ok = ~np.asarray(values.is_null().to_numpy(zero_copy_only=False), dtype=bool)
        self.n = n

    def take(self, idx):
        import numpy as np

        return self.data[np.clip(idx, 0, len(self.data) - 1)]


def _varint(b: _Batch, pos, ok, max_bytes: int):
    """Unsigned varints at ``pos`` for rows in ``ok``; returns (value uint64, new pos, ok)."""
    import numpy as np

    result = np.zeros(b.n, dtype=np.uint64)
    cur = pos.copy()
    done = ~ok
    for k in range(max_bytes):
        active = ~done
        short = active & (cur >= b.end)  # bytes ran out inside the varint
        ok = ok & ~short
        done |= short
        active &= ~short
        byte = b.take(cur).astype(np.uint64)
        result |= np.where(active, (byte & np.uint64(0x7F)) << np.uint64(7 * k), np.uint64(0))
        cur = cur + active
        done |= active & (byte < 0x80)
    ok = ok & done  # still open after max_bytes: too long
    return result, cur, ok


def _read_long(b: _Batch, pos, ok):
    import numpy as np

    raw, pos, ok = _varint(b, pos, ok, 10)
    value = (raw >> np.uint64(1)).astype(np.int64) ^ -(raw & np.uint64(1)).astype(np.int64)
    return value, pos, ok


def _read_int(b: _Batch, pos, ok):
    import numpy as np

    raw, pos, ok = _varint(b, pos, ok, 5)
    low = (raw & np.uint64(0xFFFFFFFF)).astype(np.int64)
    value = ((low >> 1) ^ -(low & 1)).astype(np.int32)
    return value, pos, ok


def _read_fixed_width(b: _Batch, pos, ok, width: int, dtype: str):
    import numpy as np

    ok = ok & (pos + width <= b.end)
    idx = np.where(ok, pos, 0)[:, None] + np.arange(width)
    raw = np.ascontiguousarray(b.take(idx))
    value = raw.view(dtype).reshape(b.n) if b.n else np.zeros(0, dtype=dtype)
    return value, pos + np.where(ok, width, 0), ok


def _slices(b: _Batch, start, length, ok):
    """Arrow offsets and data buffer holding ``data[start:start+length]`` for ok rows."""
    import numpy as np

    lens = np.where(ok, length, 0).astype(np.int64)
    offsets = np.zeros(b.n + 1, dtype=np.int64)
    np.cumsum(lens, out=offsets[1:])
    total = int(offsets[-1])
    if total:
        idx = np.repeat(start - offsets[:-1], lens) + np.arange(total, dtype=np.int64)
        data = b.take(idx)
    else:
        data = np.zeros(0, dtype=np.uint8)
    return offsets, data


def _read_bytes(b: _Batch, pos, ok):
    length, start, ok = _read_long(b, pos, ok)
    ok = ok & (length >= 0) & (length <= b.end - start)  # no sum: a length near 2**63 would overflow
    return (start, length), start + (length * ok), ok


def _read(schema: Any, b: _Batch, pos, ok):
    """Read one value of ``schema`` for every row; returns (value, pos, ok).

    ``value`` is a numpy array, a (start, length) pair for byte strings, a
    (index, [branch values]) pair for unions or a dict for records.
    """
    import numpy as np

    schema = _norm(schema)
    if isinstance(schema, str):
        if schema == "null":
            return None, pos, ok
        if schema == "boolean":
            byte = b.take(pos)
            ok = ok & (pos < b.end) & (byte <= 1)
            return byte == 1, pos + ok, ok
        if schema == "int":
            return _read_int(b, pos, ok)
        if schema == "long":
            return _read_long(b, pos, ok)
        if schema == "float":
            return _read_fixed_width(b, pos, ok, 4, "<f4")
        if schema == "double":
            return _read_fixed_width(b, pos, ok, 8, "<f8")
        if schema in ("bytes", "string"):
            return _read_bytes(b, pos, ok)
    if isinstance(schema, list):
        index, start, ok = _read_long(b, pos, ok)
        ok = ok & (index >= 0) & (index < len(schema))
        new_pos = start.copy()
        values = []
        for i, branch in enumerate(schema):
            mask = ok & (index == i)
            value, b_pos, b_ok = _read(branch, b, start, mask)
            ok = np.where(mask, b_ok, ok)
            new_pos = np.where(mask, b_pos, new_pos)
            values.append(value)
        return (index, values), new_pos, ok
    kind = schema["type"]
    if kind == "record":
        out = {}
        for field in schema["fields"]:
            out[field["name"]], pos, ok = _read(field["type"], b, pos, ok)
        return out, pos, ok
    if kind == "enum":
        index, pos, ok = _read_int(b, pos, ok)
        ok = ok & (index >= 0) & (index < len(schema["symbols"]))
        return index, pos, ok
    if kind == "fixed":
        size = int(schema["size"])
        ok = ok & (pos + size <= b.end)
        return (pos, np.full(b.n, size, dtype=np.int64)), pos + np.where(ok, size, 0), ok
    raise LayoutError(f"unsupported Avro type {kind!r}")


def _to_arrow(schema: Any, value, b: _Batch, valid):
    """Arrow array of a decoded value, null where ``valid`` is false."""
    import numpy as np
    import pyarrow as pa

    schema = _norm(schema)
    mask = ~valid
    if isinstance(schema, list):
        index, values = value
        non_null = [i for i, br in enumerate(schema) if _norm(br) != "null"][0]
        return _to_arrow(schema[non_null], values[non_null], b, valid & (index == non_null))
    if isinstance(schema, str):
        if schema == "null":
            return pa.nulls(b.n)
        if schema in ("bytes", "string"):
            start, length = value
            offsets, data = _slices(b, start, length, valid)
            typ = pa.large_binary() if schema == "bytes" else pa.large_string()
            arr = pa.Array.from_buffers(
                typ, b.n, [pa.py_buffer(np.packbits(valid, bitorder="little")),
                           pa.py_buffer(offsets), pa.py_buffer(data)])
            return arr.cast(pa.binary() if schema == "bytes" else pa.string())
        return pa.array(value, mask=mask)
    kind = schema["type"]
    if kind == "record":
        children = [_to_arrow(f["type"], value[f["name"]], b, valid) for f in schema["fields"]]
        return pa.StructArray.from_arrays(children, names=[f["name"] for f in schema["fields"]],
                                          mask=pa.array(mask))
    if kind == "enum":
        symbols = np.array(schema["symbols"], dtype=object)
        picked = symbols[np.clip(value, 0, len(symbols) - 1)]
        return pa.array(picked, type=pa.string(), mask=mask)
    if kind == "fixed":
        start, length = value
        offsets, data = _slices(b, start, length, valid)
        arr = pa.Array.from_buffers(pa.large_binary(), b.n, [
            pa.py_buffer(np.packbits(valid, bitorder="little")), pa.py_buffer(offsets), pa.py_buffer(data)])
        return arr.cast(pa.binary())
    raise LayoutError(f"unsupported Avro type {kind!r}")


def decode_batch(values, schema: dict):
    """Decode one Arrow array of payloads: returns (dict name -> Arrow array, ok mask)."""
    b = _Batch(values)
    record, _, ok = _read(schema, b, b.pos.copy(), b.ok.copy())
    arrays = {f["name"]: _to_arrow(f["type"], record[f["name"]], b, ok) for f in schema["fields"]}
    return arrays, ok


def decode_payloads(df: DataFrame, layout: str | dict, value: str = "value",
                    mode: str = "strict", decoded_col: str | None = None,
                    keep_value: bool = False) -> DataFrame:
    """Add the layout's fields as top-level columns decoded from ``value``.

    mode:
        ``strict``     (default) the query fails on any payload that does not decode.
        ``permissive`` undecodable payloads give null fields.
    decoded_col: if given, a boolean column saying whether the payload decoded.
    keep_value: keep the payload column (dropped by default).
    Other columns pass through unchanged; select only the ones you need first.
    """
    if mode not in ("strict", "permissive"):
        raise ValueError("mode must be 'strict' or 'permissive'")
    schema = parse_layout(layout)
    fields = _spark_type(schema).fields
    names = {f.name for f in fields}
    passthrough = [f for f in df.schema.fields
                   if (f.name != value or keep_value) and f.name not in names and f.name != decoded_col]
    out_fields = list(passthrough) + list(fields)
    if decoded_col:
        out_fields.append(T.StructField(decoded_col, T.BooleanType(), False))
    out_schema = T.StructType(out_fields)
    pass_names = [f.name for f in passthrough]
    strict = mode == "strict"

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            arrays, ok = decode_batch(batch.column(value), schema)
            if strict and not ok.all():
                raise ValueError(
                    f"{int((~ok).sum())} payload(s) do not decode with layout {schema.get('name')!r}; "
                    "use permissive mode to keep going")
            cols = [batch.column(name) for name in pass_names]
            cols += [arrays[f.name] for f in fields]
            if decoded_col:
                cols.append(pa.array(ok, type=pa.bool_()))
            yield pa.RecordBatch.from_arrays(cols, schema=_arrow_schema(out_schema))

    return df.mapInArrow(run, out_schema)


def _arrow_schema(schema: T.StructType):
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def decodes_by_topic(df: DataFrame, layouts: dict[str, dict | str], value: str = "value",
                     topic: str = "topic", out: str = "decoded") -> DataFrame:
    """Add a boolean ``out``: does each payload decode with its topic's layout?

    One pass over mixed-topic messages; topics without a layout get null. The
    payload column is kept.
    """
    schemas = {name: parse_layout(layout) for name, layout in layouts.items()}
    out_schema = T.StructType([f for f in df.schema.fields if f.name != out]
                              + [T.StructField(out, T.BooleanType(), True)])
    names = [f.name for f in out_schema.fields if f.name != out]

    def run(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        for batch in batches:
            topics = batch.column(topic)
            flags = np.zeros(batch.num_rows, dtype=bool)
            known = np.zeros(batch.num_rows, dtype=bool)
            for name, schema in schemas.items():
                mask = np.asarray(pc.fill_null(pc.equal(topics, name), False).to_numpy(zero_copy_only=False))
                if not mask.any():
                    continue
                idx = np.nonzero(mask)[0]
                _, ok = decode_batch(batch.column(value).take(pa.array(idx)), schema)
                flags[idx] = ok
                known[idx] = True
            cols = [batch.column(n) for n in names] + [pa.array(flags, mask=~known, type=pa.bool_())]
            yield pa.RecordBatch.from_arrays(cols, schema=_arrow_schema(out_schema))

    return df.mapInArrow(run, out_schema)
