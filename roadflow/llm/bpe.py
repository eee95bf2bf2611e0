"""Byte-level BPE encoding and decoding with the rank file of a public tokenizer.

A text splits into pieces, and each piece merges its pair of lowest rank, the leftmost first, until none is
left. A segment tree over a piece's byte positions holds the smallest (rank, position) of each range, so the
next merge is at its root and costs a few point updates. The trees of all new pieces of a block are worked on
together as arrays; pieces seen before come from a bounded cache.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

#: The split pattern of the rank files. \p{White_Space} says exactly which characters count as white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
_NONE = np.int64(1) << 62
#: Characters split at once, tree nodes worked on at once, and pieces remembered: bounds on a task's memory.
_BLOCK, _NODES, _REMEMBERED = 1 << 20, 1 << 19, 200_000


def read_ranks(path: str | None = None) -> bytes:
    """The content of a rank file; by default the many-language one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


class Bpe:
    """Encodes pieces by the ranks of a rank file, given as its content."""

    def __init__(self, ranks: bytes):
        self.ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)
        pairs = {(self.ids[token[:k]] << 32) | self.ids[token[k:]]: rank for token, rank in self.ids.items()
                 for k in range(1, len(token)) if token[:k] in self.ids and token[k:] in self.ids}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        self.known: dict[str, bytes] = {}

    def _ranked(self, left: np.ndarray, right: np.ndarray, position: np.ndarray) -> np.ndarray:
        """(rank << 32 | position) of neighbouring tokens; _NONE where they don't merge or one is missing (-1)."""
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), (self.merged[at] << 32) | position, _NONE)

    def _merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Token ids of pieces of at most ``width`` bytes (a power of two), as little-endian 32-bit numbers."""
        n = len(pieces)
        sizes = np.fromiter(map(len, pieces), np.int64, n)
        inside = np.arange(width) < sizes[:, None]
        # a column more on both sides: position -1 and the end are always missing tokens
        token = np.full((n, width + 2), -1, np.int64)
        token[:, 1:-1][inside] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after, before = (np.tile(np.arange(width + 2) + d, (n, 1)) for d in (1, -1))
        tree = np.full((n, 2 * width), _NONE)
        places = np.broadcast_to(np.arange(1, width + 1), (n, width))
        tree[:, width:] = self._ranked(token[:, 1:-1], token[:, 2:], places)
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        # flat views: entry k of a row lies at the row's start + k
        tokens, afters, befores, nodes = (x.reshape(-1) for x in (token, after, before, tree))
        row = np.flatnonzero(tree[:, 1] < _NONE)
        while len(row):
            at, root = row * (width + 2), row * (2 * width)
            best = nodes[root + 1]
            here = best & 0xFFFFFFFF
            gone = afters[at + here]
            right, left = afters[at + gone], befores[at + here]
            now = best >> 32
            tokens[at + here], tokens[at + gone] = now, -1
            afters[at + here], befores[at + np.minimum(right, width + 1)] = right, here
            nodes[root + width + gone - 1] = _NONE
            nodes[root + width + here - 1] = self._ranked(now, tokens[at + np.minimum(right, width + 1)], here)
            has = np.flatnonzero(left > 0)
            nodes[root[has] + width + left[has] - 1] = self._ranked(tokens[at[has] + left[has]], now[has], left[has])
            for start, leaf in ((root, gone), (root, here), (root[has], left[has])):
                node = (width + leaf - 1) >> 1
                for _ in range(width.bit_length() - 1):  # all leaves are equally deep
                    below = start + 2 * node
                    nodes[start + node] = np.minimum(nodes[below], nodes[below + 1])
                    node >>= 1
            row = row[nodes[root + 1] < _NONE]
        kept = token[:, 1:-1] >= 0
        ids = token[:, 1:-1][kept].astype("<i4").tobytes()
        ends = np.concatenate([[0], np.cumsum(kept.sum(axis=1))]) * 4
        return [ids[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]

    def learn(self, pieces: set[str]) -> None:
        """Encode the pieces not seen before."""
        if len(self.known) + len(pieces) > _REMEMBERED:
            self.known = {}
        by_width: dict[int, tuple[list[str], list[bytes]]] = {}
        for piece in pieces:
            if piece in self.known:
                continue
            raw = piece.encode("utf-8", "surrogatepass")
            if (whole := self.ids.get(raw)) is not None:
                self.known[piece] = whole.to_bytes(4, "little")
            else:
                names, raws = by_width.setdefault(max(2, 1 << (len(raw) - 1).bit_length()), ([], []))
                names.append(piece)
                raws.append(raw)
        for width, (names, raws) in by_width.items():
            step = max(1, _NODES // (8 * width))
            for at in range(0, len(names), step):
                self.known.update(zip(names[at:at + step], self._merge(raws[at:at + step], width)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit numbers."""
        split = [_pattern().findall(text) for text in texts]
        self.learn(set().union(*split))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]


@lru_cache(maxsize=1)
def _pattern() -> regex.Pattern:
    return regex.compile(PATTERN)


@lru_cache(maxsize=2)
def _bpe(ranks: bytes) -> Bpe:
    """One encoder, with its cache, for all tasks that a worker process runs."""
    return Bpe(ranks)


def encoded(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """(doc_id, ids array<int>) for every document: its whole text without special tokens.

    Null and empty texts have no ids. Rows repeated under one id each give a row; an empty table gives none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(shared.value)
        for batch in batches:
            first, block, size = 0, [], 0
            for k, text in enumerate(batch.column("text"), 1):
                block.append(text.as_py() or "")
                size += len(block[-1])
                if size > _BLOCK or k == batch.num_rows:
                    out = bpe.encode(block)
                    ends = np.concatenate([[0], np.cumsum([len(x) // 4 for x in out])]).astype(np.int32)
                    ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(out), "<i4")))
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id")[first:k].cast(pa.int64()), ids], ["doc_id", "ids"])
                    first, block, size = k, [], 0

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decoded(rows: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``rows`` (doc_id, ids) with the bytes that the ids stand for, as ``decoded``; none for null."""
    shared = rows.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = _bpe(shared.value).ids
        vocabulary = np.empty(max(ids.values()) + 1, object)
        vocabulary[:] = b""
        vocabulary[list(ids.values())] = list(ids)
        tokens = pa.array(vocabulary, pa.large_binary())
        for batch in batches:
            column = batch.column("ids")
            # the bytes of all tokens taken lie one behind the other: each text is a stretch of them
            taken = tokens.take(column.flatten())
            starts = np.frombuffer(taken.buffers()[1], np.int64, len(taken) + 1)
            ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(column), 0).to_pylist()])
            texts = pa.Array.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(starts[ends]), taken.buffers()[2]])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), column, texts.cast(pa.binary())], ["doc_id", "ids", "decoded"])

    return rows.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")
