"""Removal of repeated passages against brute force over all strings of 100 bytes. All texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from roadflow.llm import repeated_passages as rp


def _text(rng, n, letters="abcdefgh ij"):
    return "".join(rng.choice(letters) for _ in range(n))


def _brute_force(texts: dict[int, str | None]) -> dict[int, tuple]:
    seen, out = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(data[k:k + 100])
        out[doc_id] = (len(data), int(gone.sum()), int((gone[:-1] & ~np.roll(gone, 1)[:-1]).sum()), bytes(b for b, g in zip(data, gone) if not g))
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    passage, other = _text(rng, 400), _text(rng, 150, "éß漢x ")
    found = [_text(rng, 700) for _ in range(20)]
    for text in found[:12]:
        at = rng.randrange(600)
        found += [text, text[:at] + "#" + text[at + 1:], text[at:] + _text(rng, 50), text[:99], text[:100], text[100:201]]
    found += [_text(rng, rng.randrange(60)) + passage[rng.randrange(9):] + _text(rng, rng.randrange(60)) + other for _ in range(60)]
    found += [passage * 3, other * 2, None, "", "x" * 99, "x" * 100, "x" * 101, "ab" * 3000, "\x00" * 150, other[3:], _text(rng, 300_000) + passage]
    rng.shuffle(found)
    return {3 * k - 50: t for k, t in enumerate(found)}


@pytest.mark.parametrize("crowd, heavy, chunk", [(1000, 1 << 14, 1 << 21), (5, 1, 3000), (5, 1 << 14, 3000)])
def test_repeats_equal_brute_force(spark, texts, monkeypatch, crowd, heavy, chunk):
    monkeypatch.setattr(rp, "CROWD", crowd)
    monkeypatch.setattr(rp, "HEAVY", heavy)
    monkeypatch.setattr(rp, "CHUNK", chunk)
    docs = spark.createDataFrame([(k, t, "n", 1) for k, t in texts.items()], "doc_id long, text string, key string, start long").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rp.without_repeated_passages(docs).collect()}
    assert got == _brute_force(texts)


def test_null_ids_repeated_rows_and_no_rows(spark):
    text = _text(random.Random(1), 300)
    docs = spark.createDataFrame([(None, text), (None, text), (7, text), (7, text), (8, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in rp.without_repeated_passages(docs).collect()) == [(0, 0), (0, 0), (7, 0), (7, 0), (8, 300)]
    assert rp.without_repeated_passages(docs.where("doc_id = 0")).count() == 0


def test_the_index_holds_every_longest_match():
    rng = random.Random(2)
    data = np.frombuffer("".join(_text(rng, 40, "ab") * 3 for _ in range(9)).encode() + b"\xfe", np.uint8)
    array = rp.suffix_array(data)
    raw = data.tobytes()
    assert array.tolist() == sorted(range(len(raw)), key=lambda k: raw[k:])
    at, above, shared = rp.run_samples(data)
    assert len(at) < len(data)
    for row in range(1, len(array)):
        sample = np.searchsorted(at, array[row], "right") - 1
        past = array[row] - at[sample]
        assert above[sample] + past == array[row - 1]
        match = shared[sample] - past
        a, b = raw[array[row]:], raw[array[row - 1]:]
        assert a[:match] == b[:match] and a[match] != b[match]
