"""The audit of filter orders against applying the filters one by one. All texts are made up for the test."""

from __future__ import annotations

import random
import re
from itertools import permutations

from roadflow.llm import filter_audit

LABELS = "doc_id long, quality int, toxic int, part string"


def _documents():
    rng = random.Random(2)
    words = lambda n, pool: " ".join(rng.choice(pool) for _ in range(n))
    pools = [[f"w{k}" for k in range(400)], ["a", "b", "C"], ["LOUD", "x|y", "more", "plain", *(f"v{k}" for k in range(90))]]
    texts = [words(rng.choice([0, 5, 49, 50, 80]), rng.choice(pools)) for _ in range(150)]
    texts += texts[:40] + [None, "", None, "\x85 " * 60, "ABCDE" + "x" * 95, "ABCDEF" + "x" * 94]
    return [(k, t, rng.choice(["s1", "s2", "", None]), "p") for k, t in enumerate(texts)]


def _failed(docs):
    seen = {}
    for doc_id, text, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen.setdefault(text, doc_id)
        yield {k for k, failed in zip("ABCDE", (
            len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            re.search("[#$%&*|]", text), seen[text] < doc_id)) if failed}


def test_every_order_equals_one_filter_after_another(spark):
    docs = _documents()
    labels = {k: (k % 3 == 0, k % 7 == 0) for k in range(0, len(docs), 2)}
    want = {}
    failed = list(_failed(docs))
    for part in {d[2] or "" for d in docs}:
        own = [(failed[k], *labels.get(k, (0, 0))) for k, d in enumerate(docs) if (d[2] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone, left = [d for d in left if letter in d[0]], [d for d in left if letter not in d[0]]
                total[letter] += len(gone)
                want[part, "".join(order), step] = [
                    len(left), len(gone), sum(letter in d[0] for d in own) - len(gone), sum(d[0] == {letter} for d in own),
                    sum(d[1] for d in gone), sum(d[2] for d in gone)]
        for (p, order, step), row in want.items():
            if p == part:
                row.append(total[order[step - 1]])
    rows = [(k, int(a), int(b), "p") for k, (a, b) in labels.items()] + [(999, 1, 1, "p"), (None, None, None, None)]
    found = filter_audit.corpus_filter_audit(spark.createDataFrame(docs, "doc_id long, text string, source string, part string").repartition(4),
                                             spark.createDataFrame(rows + rows[:9], LABELS)).collect()
    assert len(found) == len(want) and {(r[0], r[1], r[2]): list(r[3:]) for r in found} == want


def test_repeated_rows_null_ids_and_no_rows(spark):
    labels = spark.createDataFrame([], LABELS)
    docs = spark.createDataFrame([(1, "t", "s"), (1, "t", "s"), (None, "t", "s"), (None, "u", "s")], "doc_id long, text string, source string")
    first = {r.filter_order: r for r in filter_audit.corpus_filter_audit(docs, labels).where("step = 1").collect()}
    assert len(first) == 120 and (first["EABCD"].kept, first["EABCD"].removed) == (2, 2)
    assert filter_audit.corpus_filter_audit(docs.where("doc_id = 5"), labels).count() == 0


def test_swaps_lead_through_every_order():
    for n in range(6):
        order, seen = list(range(n)), {tuple(range(n))}
        for k in filter_audit.level_swaps(n):
            order[k:k + 2] = order[k + 1], order[k]
            seen.add(tuple(order))
        assert seen == set(permutations(range(n))) and len(filter_audit.level_swaps(n)) == len(seen) - 1
