"""Near-duplicate documents by MinHash and an LSH forest.

A document is its set of five-word shingles. Each of TREES sorted orders lists the documents by a label of
DEPTH min-hashes of its own. Documents with similar sets share long label prefixes and so stand close together:
a document's neighbours in an order are those with the longest common prefix, a deep one where the region is
crowded and a shallow one where it is sparse. Candidates come from neighbours alone, never from all pairs of a
region, and every link is confirmed on the full shingle sets.

Linked documents form components. A second pass over the same orders looks past a document's own component to
its nearest neighbours in others. Documents with one and the same set count as one throughout.

Where more documents stand close together than neighbours cover, as around a passage that many of them hold, an
exact join over their rarest shingles finds every link that is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from roadflow.llm.words import lower_words, window_hashes
from roadflow.operators.components import connected_components
from roadflow.session import staged

SHINGLE = 5
TREES, DEPTH = 14, 6
#: Neighbours must share this many min-hashes of an order: two sets of similarity 0.75 do in some order
#: with a chance of 1 - (1 - 0.75 ** 2) ** 14, or 0.99999.
MIN_DEPTH = 2
#: Nearest neighbours taken on each side, in documents or, later, in components.
NEIGHBOURS = 3
#: Most ids (16 MB of them) that are sent to all tasks to pick the texts of; more are joined by a shuffle.
SENT_IDS = 2_000_000
#: Shingles of a component that are compared at once, about, and how many texts one task compares with them.
INDEXED, COMPARED = 1 << 20, 1 << 12
#: Counters of how common shingles are. Shingles that share one only look more common than they are.
SLOT_BITS = 20
#: Smallest size of each size class of sets, in steps of about 15%.
_CLASSES = np.unique(np.ceil(1.15 ** np.arange(230)).astype(np.int64))

_MULTIPLY = (np.random.default_rng(7).integers(1, 1 << 63, TREES * DEPTH, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct five-word shingles, A-Z in lower case.

    Fewer than five words are one shingle; no words, none. Words part at ASCII white space.
    """
    words = lower_words(text)
    return np.unique(window_hashes(words, min(SHINGLE, len(words))))


def minhashes(items: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set, as big-endian 32-bit numbers."""
    low = np.full(len(_MULTIPLY), 0xFFFFFFFF, np.uint64)
    for at in range(0, len(items), 2048):  # a bounded block, however long the text
        low = np.minimum(low, (np.multiply.outer(_MULTIPLY, items[at:at + 2048]) >> np.uint64(32)).min(axis=1))
    return low.astype(">u4")


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, labels, sketches = [], [], [], []
        for text in batch.column("text"):
            found = shingles(text.as_py())
            low = minhashes(found)
            sizes.append(len(found))
            keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
            labels.append(low.tobytes())
            sketches.append(low.astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), *(pa.array(x, pa.binary()) for x in (keys, labels, sketches))],
            ["doc_id", "n_shingles", "set_key", "minhashes", "sketch"])


def _neighbour_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of neighbouring documents of different components, from rows in the order of (tree, label)."""
    carried = None
    for batch in batches:
        if not batch.num_rows:
            continue
        width = 4 * DEPTH
        now = {name: batch.column(name).to_numpy() for name in ("tree", "doc_id", "component", "n_shingles")}
        now["label"] = np.frombuffer(b"".join(batch.column("label").to_pylist()), np.uint8).reshape(-1, width)
        now["sketch"] = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(-1, TREES * DEPTH)
        if carried:
            now = {k: np.concatenate([carried[k], v]) for k, v in now.items()}
        n, component = len(now["tree"]), now["component"]
        starts = np.flatnonzero(np.concatenate([[True], component[1:] != component[:-1]]))
        run = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, n)))
        ends = np.append(starts[1:], n) - 1
        found = []
        for k in range(1, NEIGHBOURS + 1):
            has = np.flatnonzero(run >= k)
            found.append((has, ends[run[has] - k]))
            has = np.flatnonzero(run + k < len(starts))
            found.append((has, starts[run[has] + k]))
        i, j = (np.concatenate(x) for x in zip(*found))
        small, large = np.minimum(now["n_shingles"][i], now["n_shingles"][j]), np.maximum(now["n_shingles"][i], now["n_shingles"][j])
        near = ((now["tree"][i] == now["tree"][j]) & (component[i] != component[j]) & (100 * small >= 75 * large)
                & (now["label"][i, :4 * MIN_DEPTH] == now["label"][j, :4 * MIN_DEPTH]).all(axis=1))
        i, j = i[near], j[near]
        # agreement over all min-hashes, less the chance agreement of single bytes; 0.5 is five deviations below 0.75
        alike = (now["sketch"][i] == now["sketch"][j]).mean(axis=1)
        i, j, alike = i[alike >= 0.5], j[alike >= 0.5], alike[alike >= 0.5]
        ids = now["doc_id"]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.minimum(ids[i], ids[j])), pa.array(np.maximum(ids[i], ids[j])), pa.array(alike)], ["a", "b", "alike"])
        last = ends[-NEIGHBOURS:]
        carried = {k: v[last].copy() for k, v in now.items()}


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether each pair's full sets are similar, from rows in the order of (a, b): a's own text first, then its partners'."""
    first, own = None, None
    for batch in batches:
        out = []
        for a, b, text in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), batch.column("text")):
            found = shingles(text.as_py())
            if a == b:
                first, own = a, found
            elif a == first:
                shared = len(np.intersect1d(own, found, assume_unique=True))
                out.append((a, b, 100 * shared >= 75 * (len(own) + len(found) - shared)))
        a, b, linked = zip(*out) if out else ((),) * 3
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(linked, pa.bool_())], ["a", "b", "linked"])


def _confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with linked. Each text travels once for every pair that it is the second of."""
    roles = pairs.select("a", "b").union(pairs.select("a", F.col("a").alias("b")).distinct())
    rows = roles.join(texts, roles["b"] == texts["doc_id"]).select("a", "b", "text")
    rows = rows.repartition("a").sortWithinPartitions("a", F.col("a") != F.col("b"), "b")
    return staged(rows.mapInArrow(_confirmed, "a long, b long, linked boolean"), "near_dedup")


def _in_regions(sets: DataFrame, which: Column) -> DataFrame:
    """The ids of sets in regions, places of one order that share MIN_DEPTH min-hashes, for which ``which`` holds."""
    places = sets.select("doc_id", "component", F.posexplode(F.array(*(
        F.substring("minhashes", 4 * DEPTH * t + 1, 4 * MIN_DEPTH) for t in range(TREES)))).alias("tree", "region"))
    chosen = places.groupBy("tree", "region").agg(which.alias("chosen")).where("chosen")
    return places.join(chosen, ["tree", "region"]).select("doc_id").distinct()


def _with_company(sets: DataFrame) -> DataFrame:
    """The sets that share a region with another one; the others can't have neighbours."""
    return sets.join(_in_regions(sets.withColumn("component", F.col("doc_id")), F.count("*") > 1), "doc_id", "left_semi")


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    for batch in batches:
        for text in batch.column("text"):
            np.add.at(counts, _slots(shingles(text.as_py())), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])


def _slots(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def rarest(found: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """For each size class that a similar set can have: the set's own class, that class, and the set's rarest shingles.

    Sets of a and b shingles have a similarity of 0.75 when they share at least 3 (a + b) / 7. All but one less
    than these then stand among the rest, so the sets share one of their rarest a + 1 - 3 (a + b) / 7.
    """
    size = len(found)
    least, most = -(-3 * size // 4), 4 * size // 3
    own, first, last = np.searchsorted(_CLASSES, [size, least, most], "right") - 1
    ordered = found[np.lexsort((found, counts[_slots(found)]))]
    for other in range(first, last + 1):
        shared = -(-3 * (size + max(int(_CLASSES[other]), least)) // 7)
        if shared <= size:
            yield int(own), other, ordered[:size - shared + 1]


def _first_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A member of the block that each compared text is similar to, if any.

    Rows come in the order of (partner, block, part): first the block's members, then the texts to compare with
    them. The members are held as one sorted list of shingles with their owners, so a text is looked up once for
    all of them.
    """
    now, ids, sets, held = None, [], [], None
    columns = ["partner", "block", "part", "compared", "doc_id"]
    for batch in batches:
        out = []
        for *place, compared, doc_id, text in zip(*(batch.column(c).to_pylist() for c in columns), batch.column("text")):
            found = shingles(text.as_py())
            if place != now:
                now, ids, sets, held = place, [], [], None
            if not compared:
                ids.append(doc_id)
                sets.append(found)
                continue
            if held is None:
                held, sizes = np.concatenate(sets), np.array([len(x) for x in sets])
                order = np.argsort(held, kind="stable")
                held, owner = held[order], np.repeat(np.arange(len(sets)), sizes)[order]
                sets = []
            end = np.searchsorted(held, found, "right")
            n = end - np.searchsorted(held, found, "left")
            owners = owner[np.repeat(end - np.cumsum(n), n) + np.arange(n.sum())]
            shared = np.bincount(owners, minlength=len(ids))
            linked = np.flatnonzero(100 * shared >= 75 * (len(found) + sizes - shared))
            if len(linked):
                out.append((doc_id, ids[linked[0]]))
        a, b = zip(*out) if out else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array([True] * len(a), pa.bool_())], ["a", "b", "linked"])


def _comparisons(crowd: DataFrame) -> DataFrame:
    """Which documents of ``crowd`` can be similar to a member of which block of another component: doc_id, partner, block.

    Of two components, the documents of the smaller one are compared with the blocks of the larger one.
    """
    counted = crowd.select("text").mapInArrow(_slot_counts, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    counts[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    shared = crowd.sparkSession.sparkContext.broadcast(counts)
    kept = ["doc_id", "component", "members", "block"]

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *own, text in zip(*(batch.column(c).to_pylist() for c in kept), batch.column("text")):
                parts = list(rarest(shingles(text.as_py()), shared.value))
                n = [len(part) for _, _, part in parts]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(np.full(sum(n), x)) for x in own), pa.array(np.repeat([x for x, _, _ in parts], n)),
                     pa.array(np.repeat([x for _, x, _ in parts], n)), pa.array(np.concatenate([x for _, _, x in parts]).view(np.int64))],
                    [*kept, "own", "other", "shingle"])

    rows = staged(crowd.mapInArrow(keyed, ", ".join(f"{c} long" for c in [*kept, "own", "other", "shingle"])), "near_dedup")
    # components meet first, so that the many documents of one are never paired with each other
    small = rows.select("shingle", "own", "other", "component", "members").distinct()
    large = rows.select("shingle", F.col("other").alias("own"), F.col("own").alias("other"), F.col("component").alias("partner"),
                        F.col("members").alias("partners"), "block").distinct()
    met = small.join(large, ["shingle", "own", "other"]).where("members < partners or members = partners and component < partner")
    return (met.select("shingle", "own", "other", "component", "partner", "block")
            .join(rows.drop("block", "members"), ["shingle", "own", "other", "component"]).select("doc_id", "partner", "block").distinct())


def _crowd_links(crowd: DataFrame) -> DataFrame:
    """Links (a, b, linked) between the components in ``crowd`` (doc_id, component, members, block, text).

    A document has at most one link to each block, which is enough to join the two components. Texts compared with
    one block are spread over tasks, each with its own copy of the block.
    """
    pairs = staged(_comparisons(crowd), "near_dedup")
    parts = pairs.groupBy("partner", "block").agg(F.ceil(F.count("*") / COMPARED).alias("parts"))
    compared = (pairs.join(parts, ["partner", "block"]).join(crowd.select("doc_id", "text"), "doc_id")
                .select("partner", "block", F.pmod(F.xxhash64("doc_id"), "parts").alias("part"), F.lit(True).alias("compared"), "doc_id", "text"))
    blocks = (crowd.withColumnRenamed("component", "partner").join(parts, ["partner", "block"])
              .select("partner", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.lit(False).alias("compared"), "doc_id", "text"))
    place = ["partner", "block", "part"]
    rows = blocks.union(compared).repartition(*place).sortWithinPartitions(*place, "compared", "doc_id")
    return staged(rows.mapInArrow(_first_links, "a long, b long, linked boolean"), "near_dedup")


def _candidates(sets: DataFrame, components: DataFrame) -> DataFrame:
    """Neighbours of different components over all sorted orders: a, b, alike."""
    rows = sets.join(components, "doc_id", "left").select(
        "doc_id", "n_shingles", "sketch", F.coalesce("component", "doc_id").alias("component"),
        F.posexplode(F.array(*(F.substring("minhashes", 4 * DEPTH * t + 1, 4 * DEPTH) for t in range(TREES)))).alias("tree", "label"))
    order = ["tree", "label", "doc_id"]
    return (rows.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(_neighbour_pairs, "a long, b long, alike double").groupBy("a", "b").agg(F.max("alike").alias("alike")))


def _two_each(pairs: DataFrame) -> DataFrame:
    """Each document's most similar candidate and its smallest one: enough to join most of a group at once."""
    both = pairs.union(pairs.select("b", "a", "alike")).toDF("own", "other", "alike")
    chosen = both.groupBy("own").agg(F.max(F.struct("alike", -F.col("other")))["col2"].alias("best"), F.min("other").alias("low"))
    other = F.explode(F.array(-F.col("best"), F.col("low")))
    return chosen.select("own", other.alias("other")).select(F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")).distinct()


def _extended(components: DataFrame, checked: DataFrame) -> DataFrame:
    """``components`` (doc_id, component) after joining those that the linked pairs in ``checked`` connect."""
    of_a, of_b = components.toDF("a", "ca"), components.toDF("b", "cb")
    between = (checked.where("linked").join(of_a, "a", "left").join(of_b, "b", "left")
               .select(F.coalesce("ca", "a").alias("a"), F.coalesce("cb", "b").alias("b")))
    higher = connected_components(between)
    known = components.union(higher.select("node", F.col("node"))).distinct()
    return staged(known.join(higher.toDF("component", "top"), "component", "left").select(
        "doc_id", F.coalesce("top", "component").alias("component")), "near_dedup")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of near-duplicates of every document: doc_id, n_shingles, component_id, kept.

    Two documents are linked when their shingle sets have a similarity of at least 0.75. component_id is
    the smallest doc_id that a document reaches over links, itself included; ``kept`` marks that document.
    Null and empty texts have no shingles and are linked with nothing, nor are rows with a null id. An
    empty table gives no rows.
    """
    signed = staged(docs.select("doc_id", "text").mapInArrow(
        _signed, "doc_id long, n_shingles long, set_key binary, minhashes binary, sketch binary"), "near_dedup")
    whole = signed.where("doc_id is not null and set_key is not null")
    first = whole.groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    sets = staged(_with_company(whole.join(first, "set_key").where("doc_id = first_id").select("doc_id", "n_shingles", "minhashes", "sketch")), "near_dedup")
    ids = sets.select("doc_id")
    if ids.count() <= SENT_IDS:  # then only these texts are ever shuffled
        ids = F.broadcast(ids)
    texts = staged(docs.select("doc_id", "text").join(ids, "doc_id", "left_semi"), "near_dedup")

    # the first pass joins most of each group; the second looks past what is joined to other groups near by
    alone = sets.select("doc_id", F.col("doc_id").alias("component")).limit(0)
    checked = _confirm(staged(_two_each(_candidates(sets, alone)), "near_dedup"), texts)
    components = _extended(alone, checked)
    pairs = staged(_candidates(sets, components).select("a", "b").join(checked, ["a", "b"], "left_anti"), "near_dedup")
    found = _confirm(pairs, texts)
    components = _extended(components, found)

    # neighbours cover regions of up to NEIGHBOURS sets for certain
    placed = sets.join(components, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    crowded = _in_regions(placed, (F.count("*") > NEIGHBOURS) & (F.min("component") < F.max("component")))
    crowd = placed.join(crowded, "doc_id", "left_semi").select("doc_id", "component", "n_shingles")
    sizes = crowd.groupBy("component").agg(F.count("*").alias("members"), F.ceil(F.sum("n_shingles") / INDEXED).alias("blocks"))
    crowd = crowd.join(sizes, "component").select("doc_id", "component", "members", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block"))
    crowd = staged(crowd.join(texts, "doc_id"), "near_dedup")
    if not crowd.isEmpty():
        components = _extended(components, _crowd_links(crowd))

    groups = first.join(components, F.col("first_id") == F.col("doc_id"), "left").select(
        "set_key", F.coalesce("component", "first_id").alias("component_id"))
    return signed.join(groups, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(True)).alias("kept"))
