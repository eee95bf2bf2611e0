"""Corpus operators against brute force, exact round trips and held-out accuracy. All texts are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from roadflow.llm import archives, bpe, exact_dedup, hidden_markov, line_dedup, mixing, near_dedup, page_text, perplexity, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, entry long, component string"
ODD = [None, "", " \n\t", "one", "a b\x1cc", "ß ü " * 30, "word " * 30_000, "x" * 50_000, "tail\n\n\n\nend"]


def _words(rng, n):
    return " ".join("".join(rng.choice("aeioustrn") for _ in range(rng.randint(2, 7))) for _ in range(n))


def _docs(spark, texts):
    """Documents with nulls, repeated rows and extra columns whose names the operators use themselves."""
    rows = [(k, t, None if k % 5 == 0 else "en", None if k % 7 == 0 else f"s{k % 3}", 1, 2, "c") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [_words(rng, 60) for _ in range(40)]
    near = []
    for text in base[:10]:
        for _ in range(3):
            words = text.split()
            words[rng.randrange(60)] = "changed"
            near.append(" ".join(words))
    return ODD + base + near + base[5:15] + [b.replace(" ", "  ") for b in base[:4]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return _docs(spark, texts).cache()


OPERATORS = [
    near_dedup.near_duplicates, exact_dedup.exact_copies, line_dedup.remove_repeated_lines, mixing.mixture, mixing.mixed_documents, perplexity.quality,
    bpe.encoded, lambda d: hidden_markov.language_model_scores(d, F.lit(False), passes=1),
    lambda d: toxicity.toxicity(d, d.select("doc_id", F.lit(1).alias("toxic"))),
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_an_empty_table_gives_no_rows(spark, operator):
    assert operator(_docs(spark, ["a"]).where("doc_id < 0")).count() == 0


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = [set(near_dedup.shingles(t).tolist()) for t in texts]
    want = list(range(len(texts)))
    for _ in texts:  # labels travel one link a turn
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    want[i] = want[j] = min(want[i], want[j])
        if all(want[want[i]] == want[i] for i in range(len(want))):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {k: (len(s), want[k], want[k] == k) for k, s in enumerate(sets)}


@pytest.mark.parametrize("indexed, compared", [(near_dedup.INDEXED, near_dedup.COMPARED), (2000, 3)])
def test_a_large_group_of_near_copies_gains_only_its_own(spark, monkeypatch, indexed, compared):
    monkeypatch.setattr(near_dedup, "INDEXED", indexed)  # one block, then many, each compared by several tasks
    monkeypatch.setattr(near_dedup, "COMPARED", compared)
    rng = random.Random(4)
    base = _words(rng, 104).split()  # 100 shingles

    def changed(n):  # n words apart from each other: five shingles each
        words = list(base)
        for k in rng.sample(range(10), n):
            words[10 * k + 5] = _words(rng, 1) + "x"
        return " ".join(words)

    texts = [changed(1) for _ in range(300)] + [changed(k % 4 + 2) for k in range(60)]
    sets = [set(near_dedup.shingles(t).tolist()) for t in texts]
    want = list(range(len(texts)))
    for _ in range(len(texts)):
        before = list(want)
        for i, a in enumerate(sets):
            for j in range(i):
                if want[i] != want[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                    want[i] = want[j] = min(want[i], want[j])
        if before == want:
            break
    assert 1 < len(set(want)) < 60
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(_docs(spark, texts)).collect()}
    assert got == dict(enumerate(want))


def test_a_crowd_around_one_passage_is_linked_to_it(spark):
    rng = random.Random(8)
    passage = _words(rng, 104)  # 100 shingles; 28 more words give a similarity of 0.78, 45 more 0.69
    texts = [passage, *(f"{passage} {_words(rng, 28 if k % 2 else 45)}" for k in range(1000))]
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(_docs(spark, texts)).collect()}
    assert got == {k: 0 if k % 2 == 0 else k for k in range(1, 1001)} | {0: 0}


def test_exact_copies_equal_brute_force(docs, texts):
    groups = {}
    for k, t in enumerate(texts):
        groups.setdefault("".join(c for c in t or "" if c not in " \t\n\x0b\x0c\r"), []).append(k)
    want = {k: (min(g, key=lambda i: (-len(texts[i] or ""), i)), len(g), hashlib.sha256(n.encode()).hexdigest()) for n, g in groups.items() for k in g}
    got = {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in exact_dedup.exact_copies(docs, bucket_bytes=1000).collect()}
    assert got == want


def test_the_directory_splits_overfull_buckets_only():
    load = np.zeros(256, np.int64)
    load[:4], load[200] = 10, 500
    slots = exact_dedup.directory(load, 25)
    assert len(slots) == 256 and slots[0] == slots[1] != slots[2] and slots[200] != slots[201]
    assert len(set(slots[64:128])) == 1


def test_repeated_windows_go_and_the_first_stays(spark):
    block = "l1\nl2\nl3\nl4"
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.remove_repeated_lines(
        _docs(spark, [f"a\n{block}\nb", f"{block}\nc", None, "l1\nl2", "\n\n\n\n", "\n\n\n\n", "a\r\n\r\n\t\n\r\nb", "c\r\n\r\n\t\n\r\nd"])).collect()}
    assert got == {0: (f"a\n{block}\nb", 0), 1: ("c", 4), 2: (None, 0), 3: ("l1\nl2", 0), 4: ("\n\n\n\n", 0), 5: ("\n\n\n\n", 0),
                   6: ("a\r\n\r\n\t\n\r\nb", 0), 7: ("c\r\n\r\n\t\n\r\nd", 0)}


def test_long_passages_of_one_or_two_lines_go_too(spark):
    line, half = " ".join(["word"] * 50), " ".join(["half"] * 25)
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.remove_repeated_lines(
        _docs(spark, [f"a\n{line}\nb", f"c\n{line}\nd", line, f"{half}\n{half}", f"e\n{half}\n{half}\nf", f"g\n{half}\nh", line[5:], line[5:]])).collect()}
    assert got == {0: (f"a\n{line}\nb", 0), 1: ("c\nd", 1), 2: ("", 1), 3: (f"{half}\n{half}", 0), 4: ("e\nf", 2), 5: (f"g\n{half}\nh", 0),
                   6: (line[5:], 0), 7: (line[5:], 0)}


def test_the_mix_meets_its_targets(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 > 0, F.concat(F.lit("s"), F.least(F.col("id") % 10, F.lit(3)))).alias("source"),
                                    F.array_join(F.array_repeat(F.lit("w"), (F.col("id") % 50).cast("int")), " ").alias("text"))
    got = mixing.mixture(docs).groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target"), F.max("source_size").alias("size")).collect()
    sizes, weights = {r.source: r["size"] for r in got}, {"s1": 5, "s2": 2, "s3": 1, None: 5}
    target, open_ = {}, set(weights)
    while True:  # reshare what exceeds three times a source
        share = (sum(sizes.values()) - sum(target.values())) / sum(weights[s] for s in open_)
        full = {s for s in open_ if share * weights[s] >= 3 * sizes[s]}
        if not full:
            break
        target |= {s: 3 * sizes[s] for s in full}
        open_ -= full
    target |= {s: share * weights[s] for s in open_}
    for r in got:
        assert r.target == pytest.approx(target[r.source]) and abs(r.taken - r.target) <= 50
    assert mixing.mixed_documents(docs).select(F.sum(F.size(F.split("text", " ")))).first()[0] > 0


def test_tokens_equal_the_public_encoder_and_decode_back(docs, texts):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, bpe.read_ranks().splitlines())}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    public = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    for row in bpe.decoded(bpe.encoded(docs)).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == public.encode_ordinary(text) and bytes(row.decoded).decode() == text


def test_perplexity_probabilities_sum_to_one_and_junk_goes(spark):
    rng = random.Random(2)
    clean = [_words(rng, 80) for _ in range(60)]
    junk = "".join(rng.choice("QZXJ#0") + rng.choice("qzx ") for _ in range(600))
    docs = _docs(spark, [*clean, junk, None, " ".join(["same five words come again"] * 9)])
    model = perplexity.fit(docs)["en"]
    for context in (0, int(model.levels[3][2][7]), 12345):
        keys = np.uint64(context << 16) + np.arange(1 << 16, dtype=np.uint64)
        assert (10 ** model._log10(keys, 4)).sum() == pytest.approx(1, abs=1e-3)
    got = {r.doc_id: r for r in perplexity.quality(docs).collect()}
    assert {k for k, r in got.items() if not r.kept} == {60, 61, 62}
    assert got[62].n_repeat_words == 45 and got[61].base_failed


def test_texts_sprinkled_with_junk_go(spark):
    rng = random.Random(3)
    clean, mixed = [_words(rng, 80) for _ in range(200)], []
    for _ in range(6):  # every sixth word is deliberately corrupted for the test
        words = _words(rng, 80).split()
        words[::6] = ["".join(rng.choice("QZXJ#0qzx|") for _ in range(5)) for _ in words[::6]]
        mixed.append(" ".join(words))
    got = {r.doc_id for r in perplexity.quality(_docs(spark, clean + mixed)).where("not kept").collect()}
    assert got == set(range(200, 206))


def test_every_letter_of_any_script_counts(spark):
    rng = random.Random(4)
    usual = [_words(rng, 80).translate(str.maketrans("aeioustrn", "абвгдежзи")) for _ in range(100)]
    odd = _words(rng, 80).translate(str.maketrans("aeioustrn", "цчшщъыьэю"))  # 22 letters further on, made up for the test
    docs = spark.createDataFrame([(k, "ru", t) for k, t in enumerate([*usual, odd])] + [(1000 + k, "xx", odd) for k in range(9)], "doc_id long, lang string, text string")
    assert {r.doc_id for r in perplexity.quality(docs).where("not kept").collect()} == {100}


def test_models_have_a_greatest_size(spark, monkeypatch):
    rng = random.Random(6)
    docs = _docs(spark, [_words(rng, 80) for _ in range(60)])
    assert len(perplexity.fit(docs)["en"].levels[3][0]) > 500
    monkeypatch.setattr(perplexity, "MOST", 1000)
    model = perplexity.fit(docs)["en"]
    assert 0 < len(model.levels[3][0]) <= 500
    assert (10 ** model._log10(np.arange(1 << 16, dtype=np.uint64), 4)).sum() == pytest.approx(1, abs=1e-3)


def test_word_statistics():
    assert perplexity.word_statistics("a b\n#x\n\na b\n a b") == (7, 8, 1, 1, 0)
    assert perplexity.word_statistics("1 2 3 4 5 6 x 1 2 3 4 5 6") == (13, 13, 0, 0, 12)


def test_forward_recursion_equals_the_sum_over_all_paths():
    rng = np.random.default_rng(1)
    n = hidden_markov.STATES
    norm = lambda x, axis: x / x.sum(axis=axis, keepdims=True)
    model = hidden_markov.Hmm({}, None, None, norm(rng.random(n), 0), norm(rng.random((n, n)), 1), norm(rng.random((5, n)), 0))
    symbols = np.array([1, 4, 2, 0, 3, 3], np.int32)
    paths = sum(model.start[a] * model.emit[1, a] * model.step[a, b] * model.emit[4, b] * model.step[b, c] * model.emit[2, c]
                for a in range(n) for b in range(n) for c in range(n))
    got = model.log_likelihoods(symbols, np.array([4, 0]), np.array([2, 3]))
    assert got[1] == pytest.approx(np.log10(paths))
    begun, moved, emitted = model.expected_counts(symbols, np.array([4, 0]), np.array([2, 3]))
    assert (begun.sum(), moved.sum(), emitted.sum()) == pytest.approx((2, 3, 5))


def test_the_language_model_beats_word_frequencies(spark):
    rng = random.Random(4)
    languages = [[_words(rng, 1) for _ in range(150)] for _ in range(2)]
    docs = _docs(spark, [" ".join(rng.choices(languages[k % 2], k=80)) for k in range(300)])
    total = hidden_markov.language_model_scores(docs, F.col("doc_id") % 5 == 1).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert total[0] > total[1] + 1000


def test_toxic_texts_are_told_apart(spark):
    rng = random.Random(6)
    texts = [_words(rng, 50) + (f" grumblefrotz {_words(rng, 9)} snarkwhistle" if k % 4 == 0 else "") for k in range(400)] + [None]
    docs = _docs(spark, texts)
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    got = {r.doc_id: r.predicted for r in toxicity.toxicity(docs, labels).collect()}
    assert sum(got[k] == (k % 4 == 0) for k in range(300, 400)) >= 98 and got[400] == 0


def test_toxic_words_of_a_small_language_count(spark):
    rng = random.Random(9)
    rare = ["blivverkund", "dwompershade", "quazzelmint", "yoppertrask"]  # a tenth of the toxic texts hold one of these
    texts = [_words(rng, 30) + ("" if k % 4 else f" {rare[k // 40 % 4]}" if k % 40 == 0 else " grumblefrotz") for k in range(2000)]
    docs = _docs(spark, texts)
    labels = docs.where("doc_id < 1600").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    got = {r.doc_id: r.predicted for r in toxicity.toxicity(docs, labels).collect()}
    assert all(got[k] for k in range(1600, 2000, 40)) and sum(got[k] == (k % 4 == 0) for k in range(1600, 2000)) >= 392


#: Layouts that the model has not learnt from, with invented text, and what the main text is.
OTHER_LAYOUTS = [
    ('<article><h2>Tools</h2><ul><li>a hammer</li><li>ten nails</li></ul><p>Now begin.</p></article>','Tools\na hammer\nten nails\nNow begin.'),
    ('<header><p>The daily paper</p></header><article><p>It is over.</p></article><footer><p>© Paper</p></footer>','It is over.'),
    ('Just some words on a page.','Just some words on a page.'),
    ('<main><p>The ship left at dawn, with forty people on board.</p><figure><img><figcaption>The ship in the harbour</figcaption></figure><p>It arrived at noon.</p></main>','The ship left at dawn, with forty people on board.\nThe ship in the harbour\nIt arrived at noon.'),
    ('<article><p>The shop has moved to the old mill.</p><aside><p>See our other shops.</p></aside><p>It opens at nine, as before.</p></article>','The shop has moved to the old mill.\nIt opens at nine, as before.'),
    ('<article><p>The shop has moved to the old mill.</p><form><p>Send me offers by mail.</p></form><p>It opens at nine, as before.</p></article>','The shop has moved to the old mill.\nIt opens at nine, as before.'),
    ('<nav><a>Home</a></nav><article><h1>Owls</h1><p>Owls hunt at night, and they hear very well.</p></article><section class="user-comments"><p>I saw one yesterday.</p></section>','Owls\nOwls hunt at night, and they hear very well.'),
    ('<article><h1>Owls</h1><p>Owls hunt at night, and they hear very well.</p><div class="discussion"><p>I saw one yesterday.</p><p>So did I.</p></div></article>','Owls\nOwls hunt at night, and they hear very well.'),
    ('<div class="cookie-banner"><p>This page uses cookies.</p></div><main><h1>Tea</h1><ol><li>Boil water</li><li>Wait for four minutes</li></ol></main>','Tea\nBoil water\nWait for four minutes'),
    ('<div class="sidebar"><ul><li><a>Latest</a></li></ul></div><div class="post"><p>The fair begins on Friday, and entry is free.</p><blockquote>I never miss it, says the mayor.</blockquote></div>','The fair begins on Friday, and entry is free.\nI never miss it, says the mayor.'),
    ('<article><h2>Cats</h2><p>Cats sleep a lot, mostly by day.</p><section class="comments"><ul><li>Mine sleeps at night.</li></ul></section></article>','Cats\nCats sleep a lot, mostly by day.'),
    ('<div class="content"><p>Steps:</p><ol><li>Cut</li><li>Fold</li></ol></div><div class="advert"><p>Paper at half price!</p></div>','Steps:\nCut\nFold'),
]


def test_main_text_of_other_layouts(spark):
    usual = '<nav><ul><li><a>Menu</a></ul></nav><article><h1>Head</h1><p>First text, here.<p>Second text.</article><footer>&copy; x</footer>'
    pages = [usual] * 300 + [html for html, _ in OTHER_LAYOUTS]
    rows = spark.createDataFrame([(k, "u", html) for k, html in enumerate(pages)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.main_texts(rows).where("page_id >= 300").collect()}
    assert [got[300 + k] for k in range(len(OTHER_LAYOUTS))] == [text for _, text in OTHER_LAYOUTS]


def test_main_text_of_pages(spark):
    page = ('<html><head><title>t</title></head><body><nav><ul><li><a>Menu</a></ul></nav><article><h1>Head &amp; tail</h1><p>First  text,\n here.'
            '<p>Second <b>text</b>.</article><footer>&copy; x</footer>')
    rows = [(k, "u", page) for k in range(20)] + [(20, None, None), (21, "u", ""), (22, "u", "<p")]
    got = {r.page_id: (r.text, r.n_chars) for r in page_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = "Head & tail\nFirst text, here.\nSecond text."
    assert got[0] == (text, len(text)) and got[20] == got[21] == ("", 0) and len(got) == 23


def test_both_arc_versions_convert(spark, tmp_path):
    def arc(version, records):
        more = b"" if version == 1 else b"200 - - 0 f "
        head = b"%d 0 x\nnames\n" % version
        body = b"filedesc://f 0.0.0.0 20200102030405 text/plain %s%d\n%s\n" % (more, len(head), head)
        return body + b"".join(b"http://h/%s 1.2.3.4 20200102030405 text/html %s%d\n%s\n" % (u, more, len(c), c) for u, c in records)
    os.makedirs(tmp_path / "arc")
    http = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n"
    (tmp_path / "arc/1.arc").write_bytes(arc(1, [(b"a", http + b"same\r\n\r\nWARC/1.0"), (b"b", b"")]) + b"no header\n")
    (tmp_path / "arc/2.arc.gz").write_bytes(gzip.compress(arc(2, [(b"c", http + b"same\r\n\r\nWARC/1.0"), (b"d", http + "é".encode())])))
    archives.write_warc(archives.read_arc(spark, str(tmp_path / "arc")), str(tmp_path / "warc"), F.col("uri"))
    got = {r.uri[-1]: (r.record_type, r.payload_bytes, r.refers_to, r.date) for r in archives.with_originals(archives.read_warc(spark, str(tmp_path / "warc"))).collect()}
    at = "2020-01-02T03:04:05Z"
    assert got == {"a": ("response", 16, None, at), "b": ("response", 0, None, at), "c": ("revisit", 16, "http://h/a", at), "d": ("response", 2, None, at)}
