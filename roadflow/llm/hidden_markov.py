"""A hidden Markov language model: trained by Baum-Welch over the whole corpus, scoring texts exactly.

Frequent words are symbols of their own. All other words are drawn in two steps: a state emits a class of rare
words (by their last two bytes), and the class its word by the word's count in the corpus. The model that tasks
hold is so of a fixed size, while counts of rare words stay in a table that grows with the corpus and is joined.

Each Baum-Welch pass adds up expected counts inside tasks; Spark sums them over all tasks, a row per symbol.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from roadflow.llm.words import lower_words
from roadflow.session import staged

STATES, FREQUENT, CLASSES = 8, 1 << 16, 512
#: Tokens of a training block: longer texts train as several blocks, so that a task's memory is bounded.
BLOCK = 256
#: Training blocks worked on side by side.
TOGETHER = 1024
#: Distinct words that a task counts before it passes them on.
_COUNTED = 500_000
#: The end of a text, counted as a token. No word is empty.
END = b""

_ONES = np.ones((STATES, 1))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def flushed() -> pa.RecordBatch:
        words = list(counts)
        return pa.RecordBatch.from_arrays(
            [pa.array(words, pa.binary()), pa.array([word_class(w) for w in words], pa.int32()), pa.array(counts.values(), pa.int64())], ["word", "class", "n"])

    counts: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch.column("text"):
            counts.update(lower_words(text.as_py()))
            counts[END] += 1
            if len(counts) > _COUNTED:
                yield flushed()
                counts.clear()
    yield flushed()


def word_class(word: bytes) -> int:
    """The class that a word belongs to when it is rare."""
    return zlib.crc32(word[-2:]) % CLASSES


@dataclass
class Hmm:
    """Symbols: 0 the end, then frequent words, then classes of rare words."""

    words: dict[bytes, int]
    #: Base-10 logarithm of each symbol's count + 0.5; 0 for classes, whose words have their own counts.
    log_count: np.ndarray
    #: log10 of what a class's counts are divided by; 0 for the other symbols.
    log_class: np.ndarray
    start: np.ndarray
    step: np.ndarray
    #: Probability of each symbol (row) in each state.
    emit: np.ndarray

    def symbols(self, text: str | None) -> tuple[np.ndarray, list[bytes]]:
        """A text's symbols with the end, and its rare words."""
        words = lower_words(text)
        found = np.fromiter((self.words.get(w, -1) for w in words), np.int32, len(words))
        rare = [words[k] for k in np.flatnonzero(found < 0).tolist()]
        found[found < 0] = [len(self.words) + word_class(w) for w in rare]
        return np.append(found, np.int32(0)), rare

    def log_likelihoods(self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """log10 probability of each sequence by the scaled forward recursion, all sequences side by side."""
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        going = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")  # sequences longer than t
        total, state = np.zeros(len(sizes)), np.tile(self.start, (len(sizes), 1))
        for t, n in enumerate(going.tolist()):
            state = (state[:n] @ self.step if t else state[:n]) * self.emit.take(symbols.take(starts[:n] + t), axis=0)
            scale = state @ _ONES
            total[:n] += np.log10(scale[:, 0])
            state /= scale
        out = np.empty(len(sizes))
        out[order] = total
        return out

    def expected_counts(self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, transitions and emissions of sequences of at most BLOCK symbols (forward-backward)."""
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        going = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left").tolist()
        forward, scales, seen, drawn = [], [], [], []
        state = np.tile(self.start, (len(sizes), 1))
        for t, n in enumerate(going):
            seen.append(symbols.take(starts[:n] + t))
            drawn.append(self.emit.take(seen[-1], axis=0))
            state = (state[:n] @ self.step if t else state) * drawn[-1]
            scales.append(state @ _ONES)
            state = state / scales[-1]
            forward.append(state)
        moves, back, posterior = np.zeros_like(self.step), np.ones((0, STATES)), [np.empty(0)] * len(going)
        for t in range(len(going) - 1, -1, -1):
            n, later = going[t], len(back)
            now = np.ones((n, STATES))
            if later:  # drawn still ends with what step t + 1 emitted
                ahead = drawn.pop() * back
                ahead /= scales[t + 1]
                moves += self.step * (forward[t][:later].T @ ahead)
                now[:later] = ahead @ self.step.T
            back = now
            posterior[t] = forward[t] * back
        flat, weights = np.concatenate(seen), np.concatenate(posterior).T.copy()
        emitted = np.stack([np.bincount(flat, w, len(self.emit)) for w in weights], axis=1)
        return posterior[0].sum(axis=0), moves, emitted


def _blocks(lists: pa.ListArray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The flat symbols of a column of sequences, and start and size of their blocks of at most ``longest``."""
    ends = lists.offsets.to_numpy().astype(np.int64)
    sizes = np.diff(ends)
    parts = -(-sizes // longest)
    first = np.repeat(ends[:-1], parts)
    k = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    return lists.values.to_numpy(), first + k * longest, np.minimum(np.repeat(sizes, parts) - k * longest, longest)


def _initial(vocabulary: DataFrame) -> Hmm:
    """A model whose states differ a little at random and rarely change, from the counts of the training texts."""
    top = vocabulary.where(F.length("word") > 0).orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()
    words = [END, *map(bytes, top["word"])]
    rows = vocabulary.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")).toPandas()
    tokens, types = np.zeros(CLASSES), np.zeros(CLASSES)
    tokens[rows["class"]], types[rows["class"]] = rows["n"], rows["v"]
    ends = vocabulary.where(F.length("word") == 0).select("n").first()
    counts = np.array([ends["n"] if ends else 0, *top["n"]], float)
    if ends:  # the end and the frequent words aren't drawn from classes
        np.subtract.at(tokens, [word_class(w) for w in words], counts)
        np.subtract.at(types, [word_class(w) for w in words], 1)
    share = np.concatenate([counts, tokens]) + 0.5
    noise = np.random.default_rng(11).lognormal(0, 0.5, (len(share), STATES))
    emit = share[:, None] * noise
    none = np.zeros(CLASSES)
    return Hmm({w: k for k, w in enumerate(words)}, np.concatenate([np.log10(counts + 0.5), none]),
               np.concatenate([np.zeros(len(counts)), np.log10(tokens + 0.5 * (types + 1))]),
               np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.02 / (STATES - 1)) + np.eye(STATES) * (0.98 - 0.02 / (STATES - 1)),
               emit / emit.sum(axis=0))


def _improved(model: Hmm, texts: DataFrame) -> Hmm:
    """One Baum-Welch pass over the symbols of all training texts."""
    shared = texts.sparkSession.sparkContext.broadcast(model)
    size = len(model.emit)

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hmm = shared.value
        total = np.zeros((size + STATES + 1, STATES))
        for batch in batches:
            flat, starts, sizes = _blocks(batch.column("symbols"), BLOCK)
            for at in range(0, len(sizes), TOGETHER):
                begun, moved, emitted = hmm.expected_counts(flat, starts[at:at + TOGETHER], sizes[at:at + TOGETHER])
                total[:size] += emitted
                total[size:-1] += moved
                total[-1] += begun
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(total[used, s]) for s in range(STATES))], ["row", *(f"s{s}" for s in range(STATES))])

    columns = [f"s{s}" for s in range(STATES)]
    rows = (texts.select("symbols").mapInArrow(expected, "row long, " + ", ".join(f"{c} double" for c in columns))
            .groupBy("row").agg(*(F.sum(c).alias(c) for c in columns)).toPandas())
    total = np.zeros((size + STATES + 1, STATES))
    total[rows["row"]] = rows[columns]
    emitted, moved, begun = total[:size], total[size:-1] + 0.01, total[-1] + 0.01
    overall = emitted.sum(axis=1) + 0.5
    emitted = emitted + 50 * (overall / overall.sum())[:, None]  # no state rules a symbol out
    return Hmm(model.words, model.log_count, model.log_class, begun / begun.sum(), moved / moved.sum(axis=1, keepdims=True), emitted / emitted.sum(axis=0))


def language_model_scores(docs: DataFrame, held_out: Column, passes: int = 6) -> DataFrame:
    """Every text's log10 probability under a model of the texts that aren't ``held_out``.

    Returns doc_id, held_out, n_tokens (words and one end), n_known and train_tokens, base_score (smoothed
    word frequencies alone) and score (the hidden Markov model). A null text is empty: its end is its only
    token. Rows repeated under one id are scored each; an empty table gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    vocabulary = staged(texts.where("not held_out").select("text").mapInArrow(_count, "word binary, class int, n long")
                        .groupBy("word", "class").agg(F.sum("n").alias("n")), "language_model")
    known = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("types")).first()
    model = _initial(vocabulary)
    shared = spark.sparkContext.broadcast(model)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in (b.slice(at, 2000) for b in batches for at in range(0, b.num_rows, 2000)):
            found = [shared.value.symbols(text.as_py()) for text in batch.column("text")]
            ends = np.cumsum([0, *(len(s) for s, _ in found)]).astype(np.int32)
            flat = np.concatenate([s for s, _ in found]) if found else np.empty(0, np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + len(found))), batch.column("doc_id").cast(pa.int64()), batch.column("held_out"),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)), pa.array([r for _, r in found], pa.list_(pa.binary()))],
                ["row", "doc_id", "held_out", "symbols", "rare"])
            row += len(found)

    sequences = staged(texts.mapInArrow(coded, "row long, doc_id long, held_out boolean, symbols array<int>, rare array<binary>"), "language_model")
    for _ in range(passes):
        model = _improved(model, sequences.where("not held_out"))
    final = spark.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hmm = final.value
        for batch in batches:
            flat, starts, sizes = _blocks(batch.column("symbols"), 1 << 40)
            sums = lambda values: np.add.reduceat(values[flat], starts) if len(starts) else np.empty(0)
            score = hmm.log_likelihoods(flat, starts, sizes) - sums(hmm.log_class)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row", "doc_id", "held_out")), pa.array(sizes), pa.array(sums(hmm.log_count)), pa.array(score),
                 pa.array(sums(np.arange(len(hmm.emit)) < len(hmm.words)).astype(np.int64))],
                ["row", "doc_id", "held_out", "n_tokens", "counts", "score", "frequent"])

    scores = sequences.select("row", "doc_id", "held_out", "symbols").mapInArrow(
        scored, "row long, doc_id long, held_out boolean, n_tokens long, counts double, score double, frequent long")
    rare = (sequences.select("row", F.explode("rare").alias("word")).join(vocabulary.select("word", "n"), "word", "left")
            .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_counts"), F.count("n").alias("rare_known")))
    rare_counts = F.coalesce("rare_counts", F.lit(0.0))
    return scores.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.when(F.lit(known["tokens"] > 0), F.col("frequent")).otherwise(0) + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(known["tokens"]).cast("long").alias("train_tokens"),
        (F.col("counts") + rare_counts - F.col("n_tokens") * float(np.log10(known["tokens"] + 0.5 * (known["types"] + 1)))).alias("base_score"),
        (F.col("score") + rare_counts).alias("score"))
