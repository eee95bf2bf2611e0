"""Quality rules: word statistics, and perplexity under a character n-gram model of each language.

A model is an interpolated modified Kneser-Ney model over four-character sequences. Characters count as they
are, in any script: a sequence is four UTF-16 units, which fill a 64-bit key. Spark counts the sequences of all
documents but those full of symbols, and the models are sorted arrays, which every task searches.

Text that is unlike its language has a high perplexity; text that repeats a pattern has a low one. Both bands
are set from the median of the language's documents and their median distance from it, so that a share of
junk doesn't move them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from roadflow.llm.words import WHITE_SPACE, window_hashes
from roadflow.session import staged

ORDER, BITS = 4, 16
SYMBOLS = "#*$%&|<>"

#: Characters handled at once, so that memory stays bounded in very long texts.
_BLOCK = 1 << 20
#: Counts that a task holds before it passes them on.
_HELD = 1 << 22
#: Sequences in the models of all languages together, 12 bytes each and less for their shorter ones.
MOST = 1 << 23


def sequences(text: str) -> Iterator[np.ndarray]:
    """Keys of the four-character sequences that end at each character, in blocks; a text begins after three zeros."""
    before = np.zeros(ORDER - 1, np.uint64)
    for at in range(0, len(text), _BLOCK):
        units = np.frombuffer(text[at:at + _BLOCK].encode("utf-16-le", "surrogatepass"), np.uint16)
        units = np.concatenate([before, units.astype(np.uint64)])
        n = len(units) - ORDER + 1
        keys = units[:n].copy()
        for k in range(1, ORDER):
            keys <<= np.uint64(BITS)
            keys |= units[k:k + n]
        yield keys
        before = units[1 - ORDER:]


def _teaches(text: str) -> bool:
    """Whether models learn from a text: it has at most one of SYMBOLS for ten words. Others would make menus and the like probable."""
    return 10 * sum(map(text.count, SYMBOLS)) <= len(text.encode("utf-8", "surrogatepass").split())


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the sequences in a task's texts by language; a sequence comes again if there are too many to hold."""
    def rows() -> Iterator[pa.RecordBatch]:
        for lang, found in parts.items():
            keys, n = _summed(found)
            yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(lang, pa.string()), len(keys)), pa.array(keys.view(np.int64)), pa.array(n)],
                                             ["lang", "key", "n"])

    parts, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), (x.as_py() or "" for x in batch.column("text"))):
            for keys in sequences(text) if _teaches(text) else ():
                parts[lang].append(np.unique(keys, return_counts=True))
                size += len(parts[lang][-1][0])
                if size > _HELD:
                    for k, found in parts.items():
                        parts[k] = [_summed(found)]
                    size = sum(len(found[0][0]) for found in parts.values())
                    if size > _HELD // 2:
                        yield from rows()
                        parts.clear()
                        size = 0
    yield from rows()


class KneserNey:
    """Interpolated modified Kneser-Ney probabilities in sorted arrays: for each order the keys seen, their
    log10 probability, the contexts seen and the log10 weight that a context leaves to the lower order."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        levels = [(keys, counts)]  # keys are uint64, in order
        for order in range(ORDER - 1, 0, -1):  # lower orders count the distinct characters before a sequence
            levels.append(np.unique(levels[-1][0] & ((1 << BITS * order) - 1), return_counts=True))
        self.levels = []
        lower = np.full(1 << BITS, 1 / (1 << BITS))
        for order, (keys, counts) in enumerate(reversed(levels), 1):
            found = [max((counts == k).sum(), 1) for k in (1, 2, 3, 4)]
            base = found[0] / (found[0] + 2 * found[1])
            discounts = np.array([0] + [min(max(k - (k + 1) * base * found[k] / found[k - 1], 0.05), k - 0.05) for k in (1, 2, 3)])
            taken = discounts[np.minimum(counts, 3)]
            contexts, at = np.unique(keys >> BITS, return_inverse=True)
            total = np.bincount(at, counts, len(contexts))
            left = np.bincount(at, taken, len(contexts)) / total
            below = lower[keys] if order == 1 else 10 ** self._log10(keys & ((1 << BITS * (order - 1)) - 1), order - 1)
            self.levels.append((keys, np.log10((counts - taken) / total[at] + left[at] * below).astype(np.float32),
                                contexts, np.log10(left).astype(np.float32)))

    def _log10(self, keys: np.ndarray, order: int) -> np.ndarray:
        if not order:
            return np.full(len(keys), -BITS * np.log10(2))
        known, value, contexts, left = self.levels[order - 1]
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        out, new = value[at].astype(float), known[at] != keys
        if new.any():
            rest = keys[new]
            at = np.minimum(np.searchsorted(contexts, rest >> BITS), len(contexts) - 1)
            out[new] = np.where(contexts[at] == rest >> BITS, left[at], 0) + self._log10(rest & ((1 << BITS * (order - 1)) - 1), order - 1)
        return out

    def surprise(self, text: str) -> float | None:
        """Mean -log10 probability of a text's characters: the logarithm of its perplexity. None if empty."""
        total = 0.0
        for keys in sequences(text):
            found, n = np.unique(keys, return_counts=True)
            total -= float(self._log10(found, ORDER) @ n)
        return total / len(text) if text else None


def fit(docs: DataFrame) -> dict[str | None, KneserNey]:
    """A model of each language from the texts of the columns ``lang`` and ``text``; none for one whose texts are all full of symbols.

    The models reach every task whole. Where a language has more sequences than its even share of MOST, its
    rarest are left out, and the model judges them by their last characters, as it does unseen ones.
    """
    counts = staged(docs.select("lang", "text").mapInArrow(_counted, "lang string, key long, n long")
                    .groupBy("lang", "key").agg(F.sum("n").alias("n")), "sequences")
    sizes = defaultdict(dict)
    for lang, n, size in counts.groupBy("lang", F.least("n", F.lit(1000))).count().collect():
        sizes[lang][n] = size
    models = {}
    for lang, by_count in sizes.items():
        room, least = MOST // len(sizes), max(by_count)
        for n in sorted(by_count, reverse=True):
            room -= by_count[n]
            if room < 0:
                break
            least = n
        found = counts.where(F.col("lang").eqNullSafe(F.lit(lang)) & (F.col("n") >= least)).select("key", "n").toPandas()
        keys, n = found["key"].to_numpy(np.int64).view(np.uint64), found["n"].to_numpy(np.int64)
        order = np.argsort(keys)
        models[lang] = KneserNey(keys[order], n[order])
    return models


def word_statistics(text: str) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text."""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [x for x in text.split("\n") if x.strip(WHITE_SPACE)]
    _, at, n = np.unique(window_hashes(words, 5), return_inverse=True, return_counts=True)
    steps = np.zeros(len(words) + 1, np.int64)  # +1 where a repeated window begins, -1 behind its end
    again = np.flatnonzero(n[at] > 1)
    steps[again] += 1
    steps[again + 5] -= 1
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), int((np.cumsum(steps) > 0).sum()))


_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def quality(docs: DataFrame, width: float = 5.0) -> DataFrame:
    """The verdict on every document: doc_id, the word statistics, surprise, base_failed, kept.

    base_failed: fewer than 10 words, or over a fifth of the words in five-word windows that the text
    repeats. Others are kept if their surprise (log10 perplexity) lies within ``width`` median distances
    of their language's median; texts of few words get a wider band, as their mean varies more. A null
    text is empty and fails; a null language is one of its own; a language without a model has no band; an empty table gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "lang", "text")
    shared = spark.sparkContext.broadcast(fit(texts))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(batch.column("lang").to_pylist(), (x.as_py() or "" for x in batch.column("text")))
            found = [(*word_statistics(text), shared.value[lang].surprise(text) if lang in shared.value else None) for lang, text in texts]
            columns = list(zip(*found)) if found else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), batch.column("lang"), *(pa.array(c, pa.int64()) for c in columns[:5]), pa.array(columns[5], pa.float64())],
                ["doc_id", "lang", *_MEASURES, "surprise"])

    rows = staged(texts.mapInArrow(measured, "doc_id long, lang string, " + ", ".join(f"{c} long" for c in _MEASURES) + ", surprise double"), "quality")
    rows = rows.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    judged = rows.where("not base_failed")
    middle = judged.groupBy("lang").agg(F.percentile_approx("surprise", 0.5, 10000).alias("middle"))
    a, m = judged.alias("a"), middle.alias("m")
    spread = (a.join(m, F.col("a.lang").eqNullSafe(F.col("m.lang"))).groupBy("m.lang", "m.middle")
              .agg(F.percentile_approx(F.abs(F.col("surprise") - F.col("middle")), 0.5, 10000).alias("spread")))
    r, s = rows.alias("r"), spread.alias("s")
    band = F.lit(width) * F.greatest("s.spread", F.lit(0.002)) * F.sqrt(1 + 100 / F.greatest("r.n_words", F.lit(1)))
    return r.join(s, F.col("r.lang").eqNullSafe(F.col("s.lang")), "left").select(
        "r.doc_id", *_MEASURES, "base_failed",
        (~F.col("base_failed") & F.coalesce(F.abs(F.col("surprise") - F.col("middle")) <= band, F.lit(True))).alias("kept"),
        "r.lang", "surprise", "middle", "spread")
