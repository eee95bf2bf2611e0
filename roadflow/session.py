"""Session helpers: a tuned SparkSession and a shared folder for durable work files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on. UTC keeps timestamp text and minute boundaries
# independent of the machine's zone; AQE coalesces small shuffles and splits
# skewed join partitions at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "roadflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the project's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. When a local session has none, one is made
    under the system temporary folder and recorded in the session so that every
    later job uses the same place. On a cluster, executors would not see such a
    folder, so the setting is required there.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        import tempfile

        current = tempfile.mkdtemp(prefix="roadflow-")
        spark.conf.set(CHECKPOINT_CONF, current)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{job}/{uuid.uuid4().hex}"


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps then read files that outlive any executor instead of repeating the work.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
