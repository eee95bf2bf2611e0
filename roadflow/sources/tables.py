"""Parquet table access by name inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "feed_messages",
    "highway_config",
    "arterial_config",
    "arterial_readings",
    "corridor_requests",
)


def table_path(folder: str, name: str) -> str:
    """Path of a named table's parquet data inside a folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the data folder.

    Nothing is selected here: callers project the columns they need so that
    the parquet scan reads only those (column pruning happens in the plan).
    """
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).feed_messages``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
