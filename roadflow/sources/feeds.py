"""Feed topics and the message archive.

A topic is ``<prefix>.<environment>.<feed>.<kind>``; the archive has the
columns of Spark's Kafka source (key, value, topic, partition, offset,
timestamp, timestampType). Archive rows that repeat a (topic, partition,
offset) are byte-identical copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import estimated_bytes

DEFAULT_PREFIX = "metro"
ENVIRONMENTS = ("prod", "dev")

# Feeds and the message kinds each publishes.
FEED_KINDS = {
    "arterial": ("inventory", "realtime"),
    "highway": ("inventory", "realtime"),
    "transit.bus": ("inventory", "realtime"),
    "transit.rail": ("inventory", "realtime"),
    "transit.travelLinks": ("inventory", "realtime"),
    "transit.rampMeter": ("inventory", "realtime"),
    "cms": ("inventory", "realtime"),
    "event": ("event",),
}

MESSAGE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")
MESSAGE_ID = ("topic", "partition", "offset")

#: Estimated size of the messages among which one task looks for copies.
PART_BYTES = 2 << 20


def topic_name(environment: str, feed: str, kind: str, prefix: str = DEFAULT_PREFIX) -> str:
    """Full topic name, checked against the known feeds and kinds."""
    if environment not in ENVIRONMENTS:
        raise ValueError(f"unknown environment {environment!r}; expected one of {ENVIRONMENTS}")
    if feed not in FEED_KINDS:
        raise ValueError(f"unknown feed {feed!r}; expected one of {sorted(FEED_KINDS)}")
    if kind not in FEED_KINDS[feed]:
        raise ValueError(f"feed {feed!r} has no kind {kind!r}; it has {FEED_KINDS[feed]}")
    return f"{prefix}.{environment}.{feed}.{kind}"


def all_topics(prefix: str = DEFAULT_PREFIX) -> list[str]:
    """Every known topic name for the prefix."""
    return [topic_name(env, feed, kind, prefix)
            for env in ENVIRONMENTS for feed, kinds in FEED_KINDS.items() for kind in kinds]


HIGHWAY_REALTIME = topic_name("dev", "highway", "realtime")
HIGHWAY_REALTIME_PROD = topic_name("prod", "highway", "realtime")
HIGHWAY_INVENTORY = topic_name("dev", "highway", "inventory")
BUS_REALTIME = topic_name("dev", "transit.bus", "realtime")
BUS_INVENTORY = topic_name("dev", "transit.bus", "inventory")


def select_topics(messages: DataFrame, topics: list[str] | tuple[str, ...] | str) -> DataFrame:
    """Keep the messages of the given exact topics (a filter the parquet scan receives)."""
    if isinstance(topics, str):
        topics = [topics]
    topics = list(topics)
    cond = F.col("topic") == topics[0] if len(topics) == 1 else F.col("topic").isin(topics)
    return messages.where(cond)


def feed_select(messages: DataFrame, environment: str = "dev", feed: str = "highway",
                kind: str = "realtime", prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """The messages of one environment and feed, one per (partition, offset), columns unchanged."""
    topic = topic_name(environment, feed, kind, prefix)
    return distinct_messages(select_topics(messages, topic))


def dealt(rows: DataFrame, messages: DataFrame, *keys: str) -> DataFrame:
    """``rows``, made from ``messages``, dealt by ``keys`` into parts that grow in number with the messages.

    Where nearly every row is a group of its own, grouping them then takes a task no more memory as the archive grows.
    """
    size = estimated_bytes(messages)
    if messages.isStreaming or size is None or size > 1 << 50:  # without an estimate Spark deals the rows
        return rows
    parts = max(messages.sparkSession.sparkContext.defaultParallelism, -(-size // PART_BYTES))
    return rows.repartition(parts, *keys)


def distinct_messages(messages: DataFrame, ids: tuple[str, ...] = MESSAGE_ID) -> DataFrame:
    """One row per (topic, partition, offset); copies are identical, so any row of a group will do."""
    return dealt(messages, messages, *ids).dropDuplicates(list(ids))


def batch_id(timestamp: Column | str = "timestamp") -> Column:
    """Arrival-second batch: floor of the arrival time in epoch seconds."""
    return F.unix_seconds(F.col(timestamp) if isinstance(timestamp, str) else timestamp)


def payload_size(value: Column | str = "value") -> Column:
    """Payload length in bytes (null for a null payload)."""
    return F.octet_length(F.col(value) if isinstance(value, str) else value)
