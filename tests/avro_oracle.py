"""A small, independent pure-Python reader of bare Avro datums, used only as a test oracle."""

from __future__ import annotations

import math
import struct


class Malformed(Exception):
    pass


def _varint(buf: bytes, pos: int, max_bytes: int) -> tuple[int, int]:
    result, shift = 0, 0
    for i in range(max_bytes):
        if pos >= len(buf):
            raise Malformed("truncated varint")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        shift += 7
        if b < 0x80:
            return result, pos
    raise Malformed("varint too long")


def _zigzag(n: int, bits: int) -> int:
    n &= (1 << bits) - 1
    v = (n >> 1) ^ -(n & 1)
    return v


def read(schema, buf: bytes, pos: int):
    if isinstance(schema, dict) and schema.get("type") in (
            "null", "boolean", "int", "long", "float", "double", "bytes", "string"):
        schema = schema["type"]
    if schema == "null":
        return None, pos
    if schema == "boolean":
        if pos >= len(buf) or buf[pos] not in (0, 1):
            raise Malformed("bad boolean")
        return buf[pos] == 1, pos + 1
    if schema == "int":
        n, pos = _varint(buf, pos, 5)
        return _zigzag(n, 32), pos
    if schema == "long":
        n, pos = _varint(buf, pos, 10)
        return _zigzag(n, 64), pos
    if schema in ("float", "double"):
        width, fmt = (4, "<f") if schema == "float" else (8, "<d")
        if pos + width > len(buf):
            raise Malformed("truncated number")
        return struct.unpack(fmt, buf[pos:pos + width])[0], pos + width
    if schema in ("bytes", "string"):
        n, pos = read("long", buf, pos)
        if n < 0 or pos + n > len(buf):
            raise Malformed("bad length")
        raw = bytes(buf[pos:pos + n])
        return (raw.decode("utf-8", "replace") if schema == "string" else raw), pos + n
    if isinstance(schema, list):
        i, pos = read("long", buf, pos)
        if not 0 <= i < len(schema):
            raise Malformed("bad union index")
        return read(schema[i], buf, pos)
    if schema["type"] == "record":
        out = {}
        for f in schema["fields"]:
            out[f["name"]], pos = read(f["type"], buf, pos)
        return out, pos
    if schema["type"] == "enum":
        i, pos = read("int", buf, pos)
        if not 0 <= i < len(schema["symbols"]):
            raise Malformed("bad enum index")
        return schema["symbols"][i], pos
    if schema["type"] == "fixed":
        n = schema["size"]
        if pos + n > len(buf):
            raise Malformed("truncated fixed")
        return bytes(buf[pos:pos + n]), pos + n
    raise ValueError(schema)


def decode(schema, payload):
    """The decoded record, or None when the payload does not decode."""
    if payload is None:
        return None
    try:
        return read(schema, bytes(payload), 0)[0]
    except Malformed:
        return None


def same_number(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b
