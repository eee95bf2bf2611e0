"""Column expressions: payload decoding, time text, geometry and JSON records."""
