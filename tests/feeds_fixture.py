"""Small made-up feeds built in tests: readings encoded as payloads with arrival seconds."""

from __future__ import annotations

from datetime import datetime, timezone

from roadflow.functions import avro
from roadflow.sources import feeds
from tests import avro_writer

T0 = 1772460000  # 2026-03-02 14:00:00 UTC


def reading_messages(spark, batches: dict[int, list[tuple]], topic: str = feeds.HIGHWAY_REALTIME,
                     second_of=lambda b: T0 + 10 * b):
    """Messages of readings (link_id, status, time, speed), batch by batch in arrival order."""
    rows, offset = [], 0
    for b in sorted(batches):
        for link_id, status, t, speed in batches[b]:
            payload = avro_writer.write(avro.SENSOR_READING, {
                "link_id": link_id, "link_status": status, "date_and_time": t, "speed": float(speed)})
            ts = datetime.fromtimestamp(second_of(b) + offset * 0.001, tz=timezone.utc)
            rows.append((str(link_id).encode(), payload, topic, 0, offset, ts, 1))
            offset += 1
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                       "timestamp timestamp, timestampType int")


def config(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "config_id int, link_id int, lat double, lon double")
