"""Readers and writers: parquet tables, the message archive, JDBC and streams."""
