"""How quality filters interact: what every order of applying them removes, and what it costs.

Each document has a mask of the filters that it fails. Per part of the corpus, Spark counts the documents of
each mask; what is left, at most one row for each mask, becomes a decision diagram with one level for each
filter. A node's low branch holds the documents that pass the filter, its high branch those that fail it, and
every node carries their counts. All orders follow from one diagram by swapping neighbouring levels. In each
order, the path along which every filter is passed tells what each step keeps and removes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from roadflow.llm.frames import WORD
from roadflow.session import staged

STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


class Node(NamedTuple):
    """Documents, good ones and toxic ones below a node; a leaf has no branches."""
    counts: tuple[int, int, int]
    passed: Node | None = None
    failed: Node | None = None


@lru_cache(1 << 14)
def _joined(passed: Node, failed: Node) -> Node:
    """The node over two branches; equal nodes are one."""
    return Node(tuple(a + b for a, b in zip(passed.counts, failed.counts)), passed, failed)


def diagram(masks: dict[int, tuple[int, int, int]], levels: int, mask: int = 0, level: int = 0) -> Node:
    """The diagram of the counts of each mask, in which level k tests bit k."""
    if level == levels:
        return Node(masks.get(mask, (0, 0, 0)))
    return _joined(diagram(masks, levels, mask, level + 1), diagram(masks, levels, mask | 1 << level, level + 1))


def swapped(node: Node, level: int) -> Node:
    """The same documents with the filters of ``level`` and the next one in the other order."""
    if level:
        return _joined(swapped(node.passed, level - 1), swapped(node.failed, level - 1))
    low, high = node.passed, node.failed
    return _joined(_joined(low.passed, high.passed), _joined(low.failed, high.failed))


@lru_cache
def level_swaps(levels: int) -> tuple[int, ...]:
    """Swaps of neighbours that lead through every order once: the last filter sweeps to and fro between the others' swaps."""
    if levels < 2:
        return ()
    swaps = []
    for turn, inner in enumerate((*level_swaps(levels - 1), None)):
        to_front = turn % 2 == 0
        swaps += range(levels - 2, -1, -1) if to_front else range(levels - 1)
        if inner is not None:
            swaps.append(inner + to_front)
    return tuple(swaps)


def audited(masks: dict[int, tuple[int, int, int]], filters: str) -> Iterator[tuple]:
    """A row for each order and step of one part, as in STEPS but without the part."""
    node, order, orders = diagram(masks, len(filters)), list(filters), {}
    for swap in (None, *level_swaps(len(filters))):
        if swap is not None:
            node = swapped(node, swap)
            order[swap:swap + 2] = order[swap + 1], order[swap]
        steps, at = [], node
        for _ in order:
            steps.append((at.passed.counts[0], at.failed.counts))
            at = at.passed
        orders["".join(order)] = steps
    # a filter that comes first removes all that fail it; one that comes last, those that fail nothing else
    fails, alone, over_all = {}, {}, defaultdict(int)
    for name, steps in orders.items():
        fails[name[0]], alone[name[-1]] = steps[0][1][0], steps[-1][1][0]
        for letter, (_, lost) in zip(name, steps):
            over_all[letter] += lost[0]
    for name, steps in orders.items():
        for step, (letter, (kept, (removed, good, toxic))) in enumerate(zip(name, steps), 1):
            yield name, step, kept, removed, fails[letter] - removed, alone[letter], good, toxic, over_all[letter]


def interactions(counted: DataFrame, filters: str) -> DataFrame:
    """Every order of ``filters``, one letter each, over counts of failure masks, as in STEPS.

    ``counted`` has part, mask (bit k: fails filter k), n, good and toxic; repeated rows add up, and a null part
    is a part of its own. An empty table gives no rows.
    """
    masks = counted.groupBy("part", "mask").agg(*(F.sum(c).cast("long").alias(c) for c in ("n", "good", "toxic")))
    parts = masks.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                steps = list(zip(*audited({m["mask"]: (m["n"], m["good"], m["toxic"]) for m in part["masks"]}, filters)))
                names = ["part", *(c.split()[0] for c in STEPS.split(", ")[1:])]
                columns = [pa.array([part["part"]] * len(steps[0]), pa.string()), pa.array(steps[0]), pa.array(steps[1], pa.int32())]
                yield pa.RecordBatch.from_arrays([*columns, *(pa.array(c, pa.int64()) for c in steps[2:])], names)

    return parts.mapInArrow(rows, STEPS)


def _bits(*failures: Column) -> Column:
    return sum((F.when(failed, 1 << k).otherwise(0) for k, failed in enumerate(failures)), F.lit(0))


def corpus_filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How five filters of a text corpus interact in each source, in all 120 orders.

    A document fails A with under 50 words, B with under 65% distinct words, C with over 5% capitals A-Z, D with
    any of ``#$%&*|``, and E when a document with a smaller id has the same text. Words part at ASCII white
    space. A null text is empty and a null source the empty one. Of rows with one text, a single one passes E,
    also where they share their id; a null id counts as the largest. Labels count once for each id, and a
    document without them is neither good nor toxic.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all("whole", F.lit(WORD), F.lit(0))
    measured = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("whole")).select(
        "doc_id", "part", "whole", words.alias("words"))
    failures = _bits(F.size("words") < 50, F.size(F.array_distinct("words")).cast("long") * 100 < F.size("words").cast("long") * 65,
                     F.regexp_count("whole", F.lit("[A-Z]")).cast("long") * 100 > F.char_length("whole").cast("long") * 5, F.col("whole").rlike("[#$%&*|]"))
    marked = labels.groupBy("doc_id").agg(*((F.max(name) == 1).cast("int").alias(to) for name, to in (("quality", "good"), ("toxic", "toxic"))))
    rows = staged(measured.select("doc_id", "part", failures.alias("mask"), F.sha2("whole", 256).alias("digest"))
                  .join(marked, "doc_id", "left").fillna(0, ["good", "toxic"]), "filter_audit")

    # all rows fail E but the first of each text, which moves over; a text of a third of all rows is reduced before it is shuffled
    first = rows.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "part", "mask", "good", "toxic")).alias("r"))
    first = first.select("r.part", "r.mask", "r.good", "r.toxic", F.lit(1).alias("n"))
    copied = F.col("mask").bitwiseOR(1 << 4).alias("mask")
    moved = first.select("part", copied, (-F.col("n")).alias("n"), (-F.col("good")).alias("good"), (-F.col("toxic")).alias("toxic"))
    return interactions(rows.select("part", copied, F.lit(1).alias("n"), "good", "toxic").unionByName(moved).unionByName(first), "ABCDE")
