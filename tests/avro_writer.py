"""A tiny writer of bare Avro datums, used only to build test payloads."""

from __future__ import annotations

import struct


def zigzag(n: int, bits: int = 64) -> int:
    return (n << 1) ^ (n >> (bits - 1))


def varint(n: int) -> bytes:
    out = bytearray()
    n &= (1 << 64) - 1
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def write(schema, value) -> bytes:
    if isinstance(schema, dict) and schema.get("type") in ("int", "long", "string", "double", "float",
                                                           "boolean", "bytes", "null"):
        schema = schema["type"]
    if schema == "null":
        return b""
    if schema == "boolean":
        return b"\x01" if value else b"\x00"
    if schema == "int":
        return varint(zigzag(value, 32) & 0xFFFFFFFF)
    if schema == "long":
        return varint(zigzag(value, 64))
    if schema == "float":
        return struct.pack("<f", value)
    if schema == "double":
        return struct.pack("<d", value)
    if schema in ("string", "bytes"):
        raw = value.encode("utf-8") if schema == "string" else value
        return write("long", len(raw)) + raw
    if isinstance(schema, list):
        for i, branch in enumerate(schema):
            if (branch == "null") == (value is None):
                return write("long", i) + write(branch, value)
        raise ValueError(value)
    if schema["type"] == "record":
        return b"".join(write(f["type"], value[f["name"]]) for f in schema["fields"])
    if schema["type"] == "enum":
        return write("int", schema["symbols"].index(value))
    if schema["type"] == "fixed":
        return value
    raise ValueError(schema)
