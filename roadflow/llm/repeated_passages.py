"""Remove every byte of a passage of at least LENGTH bytes that the corpus has already had.

Every window of LENGTH bytes has an anchor, the ANCHOR bytes inside it with the smallest hash, so equal windows
have equal anchors. Neighbouring windows with one anchor form a run.

1. Runs meet by their anchor's hash. Of runs with the same bytes, all but the first are repeats as a whole.
2. Runs that share an anchor but differ, as around a changed word or at the edge of a passage, can still have
   windows in common. They are indexed in blocks of bounded size: a run-compressed Burrows-Wheeler transform, with
   the text position of each run's first row and of the row above it. These samples give the longest match of every
   text position with the suffix above it, which is the matching statistics read here: a match of LENGTH bytes
   links two equal windows, and of linked windows all but the first are repeats.
3. An anchor that very many different runs share, such as one at the edge of a common passage, would fill a block
   alone. Its windows meet one by one, each by its own hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, functions as F

from roadflow.session import staged

LENGTH = 100
ANCHOR = 20
#: Most different runs of one anchor that are indexed together.
CROWD = 1000
#: An anchor with one in so many of all runs is crowded from the start: there are at most so many of them.
HEAVY = 1 << 14
#: Bytes hashed at a time (a longer text is hashed alone), and bytes in an index.
CHUNK, BLOCK = 1 << 20, 1 << 20

#: windows counts starts of repeats from ``start`` on; with a null content these are found to be repeats.
RUNS = "key long, content long, doc_id long, start long, windows long"
_NAMES = [column.split()[0] for column in RUNS.split(", ")]
_BYTES = np.random.default_rng(11).integers(0, 1 << 63, (2, 256), dtype=np.uint64)
_BASES = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95


@lru_cache(8)
def _powers(base: int, size: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(size, base, np.uint64))


def _hashes(data: np.ndarray, which: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes data[start:end] for arrays of both."""
    size = 1 << max(len(data) - 1, 1).bit_length()
    inverse = _powers(pow(_BASES[which], -1, 1 << 64), size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[which][data] * _powers(_BASES[which], size)[:len(data)], out=sums[1:])

    def hashed(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (sums[end] - sums[start]) * inverse[start]
        h = (h ^ h >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)
        return h ^ h >> np.uint64(29)
    return hashed


def _single_windows(data: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, ...]:
    """(key, content) of single windows, each by its own two hashes."""
    return tuple(_hashes(data, which)(start, start + LENGTH).view(np.int64) for which in (0, 1))


def anchored_runs(data: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
    """(start, windows, key, content) of the runs of windows in ``data``; ``text`` is the number of each byte's text."""
    width = LENGTH - ANCHOR + 1
    at = np.arange(max(len(data) - ANCHOR + 1, 0))
    first, second = _hashes(data, 0), _hashes(data, 1)
    anchor = first(at, at + ANCHOR)
    least, span = anchor & np.uint64(0xFFFFFFFF00000000) | at.astype(np.uint64), 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    rest = width - span
    least = np.minimum(least[:len(least) - rest], least[rest:]) & np.uint64(0xFFFFFFFF)
    whole = np.flatnonzero(text[:len(least)] == text[LENGTH - 1:])  # windows inside one text
    chosen = least[whole].astype(np.int64)
    heads = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))[:len(whole)]
    windows = np.diff(np.append(heads, len(whole)))
    start = whole[heads]
    return start, windows, anchor[chosen[heads]].view(np.int64), second(start, start + windows + LENGTH - 1).view(np.int64)


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts in chunks: their bytes, each byte's text, and each text's doc_id and offset."""
    texts = pc.fill_null(batch.column("text").cast(pa.large_binary()), b"")
    doc_id, ends = batch.column("doc_id").to_numpy(zero_copy_only=False), np.cumsum(pc.binary_length(texts).to_numpy())
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(int(np.searchsorted(ends, before + CHUNK, "right")), first + 1)
        sizes = np.diff(ends[first:last] - before, prepend=0)
        data = np.frombuffer(b"".join(texts[first:last].to_pylist()), np.uint8)
        if len(data) >= LENGTH:
            yield data, np.repeat(np.arange(last - first), sizes), doc_id[first:last], np.cumsum(sizes) - sizes
        first = last


def _rows(key, content, doc_id, start, windows) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (key, content, doc_id, start, windows)], _NAMES)


def _repeats(doc_id: np.ndarray, start: np.ndarray, windows: np.ndarray) -> pa.RecordBatch:
    """Rows of repeats; those that adjoin are joined. Their keys spread them over all tasks."""
    order = np.lexsort((start, doc_id))
    doc_id, start, windows = doc_id[order], start[order], windows[order]
    heads = np.flatnonzero(np.concatenate([[True], (doc_id[1:] != doc_id[:-1]) | (start[1:] != start[:-1] + windows[:-1])]))[:len(start)]
    windows = np.add.reduceat(windows, heads) if len(heads) else windows
    key = doc_id[heads].astype(np.int64) * np.int64(0x5851F42D4C957F2D) + start[heads]
    return _rows(key, np.ma.masked_all(len(heads), np.int64), doc_id[heads], start[heads], windows)


def _first_of_each(key, content, doc_id, start, windows) -> Iterator[pa.RecordBatch]:
    """The first run of each content among these, and the others as repeats."""
    order = np.lexsort((start, doc_id, content, key))
    key, content, doc_id, start, windows = (x[order] for x in (key, content, doc_id, start, windows))
    first = np.concatenate([[True], (key[1:] != key[:-1]) | (content[1:] != content[:-1])])[:len(key)]
    own = np.maximum.accumulate(np.where(first, np.arange(len(key)), 0))
    later = (doc_id != doc_id[own]) | (start != start[own])  # a repeated row is no repeat of itself
    yield _rows(*(x[first] for x in (key, content, doc_id, start, windows)))
    yield _repeats(doc_id[later], start[later], windows[later])


def _shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors with at least three different runs in a chunk, and under a null key the number of all runs."""
    for batch in batches:
        for data, text, _, _ in _chunks(batch):
            _, _, key, content = anchored_runs(data, text)
            pairs = np.unique(np.stack([key, content]), axis=1) if len(key) else np.empty((2, 0), np.int64)
            keys, n = np.unique(pairs[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([*keys[n > 2].tolist(), None], pa.int64()), pa.array(np.append(n[n > 2], len(key)))], ["key", "n"])


def _runs(docs: DataFrame, heavy: np.ndarray) -> DataFrame:
    """All runs of all documents as RUNS, less those found to be repeats within their chunk; ``heavy`` anchors' windows singly."""
    shared = docs.sparkSession.sparkContext.broadcast(heavy)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, text, doc_id, offset in _chunks(batch):
                start, windows, key, content = anchored_runs(data, text)
                split = np.isin(key, shared.value)
                if split.any():
                    at = np.repeat(start[split] - np.cumsum(windows[split]) + windows[split], windows[split]) + np.arange(windows[split].sum())
                    single = _single_windows(data, at)
                    start, windows, key, content = (np.concatenate([x[~split], y]) for x, y in zip(
                        (start, windows, key, content), (at, np.ones(len(at), np.int64), *single)))
                own = text[start]
                yield from _first_of_each(key, content, doc_id[own], start - offset[own], windows)

    return docs.mapInArrow(found, RUNS)


def _settled(runs: DataFrame) -> DataFrame:
    """Repeats of whole runs, and the first runs of anchors that have different ones, as RUNS."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last first run, whose anchor may go on in the next batch; whether its anchor had another before
        for batch in batches:
            repeated = batch.filter(pc.is_null(batch.column("content")))
            if repeated.num_rows:
                yield repeated
            now = [batch.filter(pc.is_valid(batch.column("content"))).column(k).to_numpy() for k in range(5)]
            if not len(now[0]):
                continue
            if held:
                now = [np.concatenate([[old], new]) for old, new in zip(held[0], now)]
            key, content, doc_id, start, windows = now
            first = np.concatenate([[True], (key[1:] != key[:-1]) | (content[1:] != content[:-1])])
            own = np.maximum.accumulate(np.where(first, np.arange(len(key)), 0))
            later = (doc_id != doc_id[own]) | (start != start[own])
            yield _repeats(doc_id[later], start[later], windows[later])
            firsts = [x[first] for x in now]
            same = firsts[0][1:] == firsts[0][:-1]
            varied = np.concatenate([[held[1] if held else False], same])
            last_varied = bool(varied[-1])
            varied[:-1] |= same
            yield _rows(*(x[:-1][varied[:-1]] for x in firsts))
            held = [x[-1] for x in firsts], last_varied
        if held and held[1]:
            yield _rows(*([x] for x in held[0]))

    order = ["key", "content", "doc_id", "start"]
    return staged(runs.repartition("key").sortWithinPartitions(*order).mapInArrow(found, RUNS), "repeated_passages")


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order. The last byte occurs nowhere else."""
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = key << np.uint64(8) | padded[k:k + n]
    order, slots, depth = np.argsort(key), np.arange(n), 8
    array, rank, key, active = order.copy(), np.empty(n, np.int64), key[order], order
    while True:
        heads = np.concatenate([[True], key[1:] != key[:-1]])
        rank[active] = slots[np.maximum.accumulate(np.where(heads, np.arange(len(heads)), 0))]
        alike = ~(heads & np.append(heads[1:], True))  # only these still need order
        active, slots = active[alike], slots[alike]
        if not len(active):
            return array
        beyond = active + depth
        key = rank[active] * (n + 1) + np.where(beyond < n, rank[np.minimum(beyond, n - 1)] + 1, 0)
        order = np.argsort(key)
        active, key, depth = active[order], key[order], 2 * depth
        array[slots] = active


def run_samples(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The run-length index of ``data``: for the first row of each run of its Burrows-Wheeler transform, in text order,
    the suffix's start, the start of the suffix above it, and how many bytes both share."""
    array = suffix_array(data)
    transform = data[array - 1]
    heads = np.flatnonzero(transform[1:] != transform[:-1]) + 1
    at, above = array[heads], array[heads - 1]
    order = np.argsort(at)
    at, above = at[order], above[order]
    shared, going = np.zeros(len(at), np.int64), np.arange(len(at))
    while len(going):  # the last byte, which is unique, ends every match
        going = going[data[at[going] + shared[going]] == data[above[going] + shared[going]]]
        shared[going] += 1
    return at, above, shared


def repeated_windows(data: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """Those of the ``valid`` starts, ascending, whose LENGTH bytes also start at an earlier valid one."""
    at, above, shared = run_samples(data)
    place = np.arange(len(data))
    sample = np.searchsorted(at, place, "right") - 1
    past = place - at[sample]
    # between samples, matches and their partners move on byte by byte; before the first sample there are none
    linked = np.flatnonzero((sample >= 0) & (shared[sample] - past >= LENGTH))
    top = place
    top[linked] = above[sample[linked]] + past[linked]
    while len(linked):
        higher = top[top[linked]]
        moved = higher != top[linked]
        top[linked] = higher
        linked = linked[moved]
    first = np.empty(len(data), np.int64)
    first[top[valid[::-1]]] = valid[::-1]  # of equal windows the earliest is written last
    return valid[first[top[valid]] < valid]


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among runs that arrive by anchor (key, doc_id, start, piece), in blocks of whole anchors."""
    block: dict[tuple[int, int], bytes] = {}
    size, last = 0, None

    def repeats() -> pa.RecordBatch:
        places = sorted(block)  # so that text order is the order in which passages count as earlier
        data = np.frombuffer(b"\xff".join(block[p] for p in places) + b"\xfe", np.uint8)  # neither byte occurs in UTF-8
        sizes = np.array([len(block[p]) for p in places])
        begin, windows = np.cumsum(sizes + 1) - sizes - 1, sizes - LENGTH + 1
        run = np.repeat(np.arange(len(places)), windows)
        within = np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows)
        found = repeated_windows(data, begin[run] + within)
        run = np.searchsorted(begin, found, "right") - 1
        doc_id, start = np.array(places, np.int64).T
        return _repeats(doc_id[run], start[run] + found - begin[run], np.ones(len(found), np.int64))

    for batch in batches:
        for key, doc_id, start, piece in zip(*(batch.column(k).to_pylist() for k in ("key", "doc_id", "start", "piece"))):
            if key != last and size >= BLOCK:
                yield repeats()
                block, size = {}, 0
            last = key
            block[doc_id, start] = piece
            size += len(piece)
    if block:
        yield repeats()


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        texts = pc.fill_null(batch.column("text").cast(pa.large_binary()), b"")
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([pack(t.as_py()) for t in texts], pa.binary())], ["doc_id", "packed"])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each listed run of a document."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        rows = []
        for doc_id, packed, runs in zip(*(batch.column(k) for k in ("doc_id", "packed", "runs"))):
            text, doc_id = unpack(packed.as_py()), doc_id.as_py()
            for run in runs.as_py():
                piece = text[run["start"]:run["start"] + run["windows"] + LENGTH - 1]
                if len(piece) >= LENGTH:
                    rows.append((run["key"], run["crowded"], doc_id, run["start"], piece))
        kinds = pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.binary()
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows) if rows else ((),) * 5, kinds)],
                                         ["key", "crowded", "doc_id", "start", "piece"])


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of crowded runs (doc_id, start, piece), one by one."""
    for batch in batches:
        start = batch.column("start").to_numpy()
        named = pa.RecordBatch.from_arrays([pa.array(np.arange(len(start))), batch.column("piece")], ["doc_id", "text"])
        for data, text, row, offset in _chunks(named):
            at = np.flatnonzero(text[:len(text) - LENGTH + 1] == text[LENGTH - 1:])
            own = text[at]
            yield from _first_of_each(*_single_windows(data, at), batch.column("doc_id").to_numpy()[row[own]],
                                      start[row[own]] + at - offset[own], np.ones(len(at), np.int64))


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        rows = []
        for packed, repeats in zip(batch.column("packed"), batch.column("repeats")):
            text, kept, spans, done = unpack(packed.as_py()), [], 0, 0
            end = None  # of the span that is open
            for start, windows in sorted((r["start"], r["windows"]) for r in repeats.as_py() or ()):
                if end is None or start > end:
                    kept.append(text[done:start])
                    spans += 1
                    end = done = 0 if end is None else end
                end = done = min(max(end, start + windows + LENGTH - 1), len(text))
            kept = b"".join(kept) + text[done:]
            rows.append((len(text), len(text) - len(kept), spans, kept))
        kinds = pa.int64(), pa.int64(), pa.int64(), pa.binary()
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, kind) for x, kind in zip(zip(*rows) if rows else ((),) * 4, kinds))],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Each document without the bytes of repeated passages: doc_id, n_bytes, n_removed, n_spans, kept.

    A byte goes if it belongs to LENGTH bytes of its text's UTF-8 that also start earlier: in a document with a
    smaller doc_id, or before in the same one. ``kept`` holds the other bytes, joined; as a passage can begin or
    end within a character, it is binary. n_spans counts the unbroken stretches removed. A null text is empty.
    A row with a null doc_id keeps its text, and no text repeats it. Rows that repeat a doc_id count as one
    document and get the same result. An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = docs.where("doc_id is not null")
    counts = staged(named.mapInArrow(_shared_anchors, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "repeated_passages")
    least = counts.where("key is null").select(F.max("n") / HEAVY).scalar()
    heavy = counts.where(F.col("key").isNotNull() & (F.col("n") >= F.greatest(least, F.lit(CROWD)))).select("key").toArrow()["key"].to_numpy()
    settled = _settled(_runs(named, np.sort(heavy)))

    varied = settled.where("content is not null")
    crowd = varied.groupBy("key").agg((F.count("*") > CROWD).alias("crowded"))
    listed = varied.join(crowd, "key").groupBy("doc_id").agg(F.collect_list(F.struct("key", "crowded", "start", "windows")).alias("runs"))
    packed = docs.mapInArrow(_packed, "doc_id long, packed binary")
    pieces = staged(packed.join(listed, "doc_id").mapInArrow(_pieces, "key long, crowded boolean, doc_id long, start long, piece binary"), "repeated_passages")
    indexed = staged(pieces.where("not crowded").repartition("key").sortWithinPartitions("key").mapInArrow(_indexed, RUNS), "repeated_passages")
    single = _settled(pieces.where("crowded").mapInArrow(_split, RUNS))

    repeats = settled.where("content is null").union(indexed).union(single.where("content is null"))
    spans = repeats.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("repeats"))
    return packed.join(spans, "doc_id", "left").select("doc_id", "packed", "repeats").mapInArrow(
        _kept, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
