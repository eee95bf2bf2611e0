"""Parquet tables kept as numbered version folders; nothing is ever overwritten.

Each commit writes a complete new version (``v00000001``, ...) and then a
marker file; readers take the newest version that has its marker, so a failed
or retried write never exposes half a table, and writing the same content again
simply adds an identical newer version. A folder left without a marker by a
failed attempt is skipped, not removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _numbered(spark: SparkSession, base: str) -> list[tuple[int, bool]]:
    """(version, committed) of every version folder under ``base``."""
    fs, root = _fs(spark, base)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v") and name[1:].isdigit():
            marker = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)
            out.append((int(name[1:]), bool(fs.exists(marker))))
    return sorted(out)


def next_version_path(spark: SparkSession, base: str) -> str:
    """A fresh version folder under ``base`` (one past every existing one, committed or not)."""
    versions = _numbered(spark, base)
    nxt = (versions[-1][0] + 1) if versions else 1
    return f"{base.rstrip('/')}/v{nxt:08d}"


def mark_committed(spark: SparkSession, path: str) -> None:
    """Write the commit marker of a finished version folder."""
    fs, p = _fs(spark, path)
    fs.create(spark._jvm.org.apache.hadoop.fs.Path(p, MARKER), True).close()


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        return [v for v, done in _numbered(self.spark, self.path) if done]

    def version_path(self, version: int) -> str:
        return f"{self.path}/v{version:08d}"

    def read(self) -> DataFrame | None:
        versions = self.versions()
        return self.spark.read.parquet(self.version_path(versions[-1])) if versions else None

    def commit(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new version and return it read back."""
        target = next_version_path(self.spark, self.path)
        df.write.mode("errorifexists").parquet(target)
        mark_committed(self.spark, target)
        return self.spark.read.parquet(target)
