"""Find texts that are equal but for white space, with an extendible-hash index on shared files.

1. Each task collapses equal texts of a batch into one entry and writes entries and documents to shared files.
2. A directory over the leading bits of the text's hash doubles until no bucket holds more than its share
   of bytes; only overfull buckets split.
3. Owner tasks read whole buckets in key order. Entries under one key form a chain and are compared byte
   by byte, so two texts with one hash stay apart.

A text that fills a third of the corpus is one entry per batch, and only one entry's bytes are held at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from roadflow.session import staged

WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Most bits of the hash that the directory can use: it has at most 2 ** DIRECTORY_BITS slots.
DIRECTORY_BITS = 18

_ENTRY = "doc_id long, n_chars long, text_sha256 string, entry long, key long, body binary"


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document; the first of equal texts in a batch carries the normalised text."""
    next_entry = TaskContext.get().partitionId() << 40
    for batch in batches:
        seen: dict[bytes, tuple[str, int, int]] = {}
        rows = []
        for text in batch.column("text").to_pylist():
            text = text or ""
            body = text.encode("utf-8", "surrogatepass").translate(None, WHITE_SPACE)
            first = body not in seen
            if first:
                digest = hashlib.sha256(body)
                seen[body] = digest.hexdigest(), next_entry, int.from_bytes(digest.digest()[:8], "big", signed=True)
                next_entry += 1
            rows.append((len(text), *seen[body], body if first else None))
        n_chars, sha, entry, key, body = zip(*rows) if rows else ((),) * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(n_chars, pa.int64()), pa.array(sha, pa.string()),
             pa.array(entry, pa.int64()), pa.array(key, pa.int64()), pa.array(body, pa.binary())],
            ["doc_id", "n_chars", "text_sha256", "entry", "key", "body"])


def directory(load: np.ndarray, capacity: int) -> np.ndarray:
    """Bucket of every slot of an extendible-hash directory.

    ``load`` has the bytes under each value of the hash's leading bits (a power of two of them). Buckets
    over ``capacity`` split in halves; the directory doubles when the bucket is as deep as itself.
    """
    below = np.concatenate([[0], np.cumsum(load)])
    slots, depth, buckets, check = np.zeros(1, np.int64), 0, 1, [(0, 0)]
    while check:
        overfull = []
        for prefix, local in check:
            width = len(load) >> local
            if width > 1 and below[(prefix + 1) * width] - below[prefix * width] > capacity:
                overfull.append((prefix, local))
        if overfull and overfull[0][1] == depth:
            slots, depth = np.repeat(slots, 2), depth + 1
        check = []
        for prefix, local in overfull:
            half = len(slots) >> (local + 1)
            slots[(2 * prefix + 1) * half:(2 * prefix + 2) * half] = buckets
            buckets += 1
            check += [(2 * prefix, local + 1), (2 * prefix + 1, local + 1)]
    return slots


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first entry with the same bytes, for entries that arrive in key order."""
    key, chain = None, []
    for batch in batches:
        roots = []
        entries = batch.column("entry").to_pylist()
        for k, entry, body in zip(batch.column("key").to_pylist(), entries, batch.column("body")):
            if k != key:
                key, chain = k, []
            body = body.as_py()
            root = next((e for e, other in chain if other == body), None)
            if root is None:
                chain.append((root := entry, body))
            roots.append(root)
        yield pa.RecordBatch.from_arrays([pa.array(entries, pa.int64()), pa.array(roots, pa.int64())], ["entry", "root"])


def exact_copies(docs: DataFrame, bucket_bytes: int = 16 << 20) -> DataFrame:
    """The group of equal texts of every document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after deleting ASCII white space; null counts as empty. The row with
    the most characters in its original text stays, then the one with the smallest doc_id (null last).
    Rows repeated under the id that stays are all marked kept. An empty table gives no rows.
    """
    spark = docs.sparkSession
    entries = staged(docs.select("doc_id", "text").mapInArrow(_entries, _ENTRY), "exact_dedup")
    heads = entries.where("body is not null")
    prefix = F.shiftrightunsigned("key", 64 - DIRECTORY_BITS)
    hist = heads.groupBy(prefix.alias("slot")).agg(F.sum(F.length("body") + 64).alias("bytes")).toPandas()
    load = np.zeros(1 << DIRECTORY_BITS, np.int64)
    load[hist["slot"].to_numpy(np.int64)] = hist["bytes"].to_numpy(np.int64)
    slots = directory(load, bucket_bytes)
    depth = len(slots).bit_length() - 1
    # at most 2 ** DIRECTORY_BITS rows of two numbers, whatever the corpus
    table = spark.createDataFrame(pa.table({"slot": np.arange(len(slots)), "bucket": slots}))
    slot = F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0).cast("long")
    owned = (heads.withColumn("slot", slot).join(F.broadcast(table), "slot")
             .select("bucket", "key", "entry", "body").repartition("bucket").sortWithinPartitions("bucket", "key", "entry"))
    roots = staged(owned.select("key", "entry", "body").mapInArrow(_chained, "entry long, root long"), "exact_dedup")

    # an entry has at most a batch of rows, so neither step brings the rows of a large group together
    best = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id").alias("keep_id"))
    summed = entries.groupBy("entry").agg(F.min(best).alias("best"), F.count("*").alias("n")).join(roots, "entry")
    groups = summed.groupBy("root").agg(F.min("best")["keep_id"].alias("keep_id"), F.sum("n").alias("group_size"))
    return entries.select("doc_id", "text_sha256", "entry").join(roots.join(groups, "root"), "entry").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
