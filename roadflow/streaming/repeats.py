"""Pass each message of a replayed log once, remembering what has passed as one bit per offset.

The state store holds a bitmap for every BUCKET offsets of a topic partition. There is no watermark: a message may
come as late as it likes, and a restart knows all that has passed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

BUCKET = 1 << 13


def _first_seen(key: tuple, frames: Iterator, state: GroupState) -> Iterator:
    seen = np.zeros(BUCKET, bool)
    if state.exists:
        bits = np.unpackbits(np.frombuffer(state.get[0], np.uint8))
        seen[:len(bits)] = bits
    for messages in frames:
        at = messages["offset"].to_numpy() % BUCKET
        new = ~seen[at] & ~messages["offset"].duplicated().to_numpy()
        seen[at] = True
        yield messages.loc[new].drop(columns="bucket")
    state.update((np.packbits(seen[:np.flatnonzero(seen)[-1] + 1]).tobytes(),))


def without_repeats(stream: DataFrame) -> DataFrame:
    """Messages of ``stream``, one for each (topic, partition, offset), which are never null in a log.

    A large partition is spread over as many tasks as it has buckets in a micro-batch.
    """
    plain = stream.withColumn("timestamp", F.unix_micros("timestamp"))  # pandas would shift times by the session's zone
    passed = (plain.withColumn("bucket", F.floor(F.col("offset") / BUCKET)).groupBy("topic", "partition", "bucket")
              .applyInPandasWithState(_first_seen, plain.schema, "seen binary", "append", GroupStateTimeout.NoTimeout))
    return passed.withColumn("timestamp", F.timestamp_micros("timestamp"))
