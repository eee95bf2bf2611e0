"""Toxicity by compression distance: what a dictionary of toxic text shortens more than one of ordinary text.

Two zstandard dictionaries are built from labelled texts, one of the words that toxic texts hold far more often
than ordinary ones and one of the commonest words of ordinary texts. A text is read in windows of one word. A
window's distance is its compressed length with the ordinary dictionary less that with the toxic one, and the
text is judged by its largest distance against a threshold calibrated on the same labelled texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from roadflow.llm.words import lower_words

DICTIONARY_BYTES, WORDS = 8192, 2000
_PUNCTUATION = b".,;:!?\"'()"
#: zstandard looks for no match in the last bytes of its input, so every window ends in a filler.
_FILLER = b" " + b"\n" * 12
#: Distances that a task remembers by word.
_REMEMBERED = 500_000
_SETTINGS = {"window_log": 14, "chain_log": 14, "hash_log": 14, "search_log": 6, "min_match": 4, "target_length": 64,
             "strategy": zstandard.STRATEGY_LAZY2, "write_content_size": False, "write_dict_id": False}


def windows(text: str | None) -> list[bytes]:
    """The words of a text in lower case, without punctuation around them."""
    return [w.strip(_PUNCTUATION) for w in lower_words(text)]


def _compressor(words: list[bytes]) -> zstandard.ZstdCompressor:
    """Compresses with a dictionary of ``words``, the first of them nearest to the input, where matches are cheapest."""
    content = (b" " + b" ".join(words[::-1]) + b" ").rjust(DICTIONARY_BYTES, b"\0")[-DICTIONARY_BYTES:]
    settings = zstandard.ZstdCompressionParameters(**_SETTINGS)
    data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=data, compression_params=settings)


def distances(toxic: list[bytes], ordinary: list[bytes]) -> Callable[[str | None], tuple[int, int]]:
    """A function giving a text's largest distance, and how many of its windows reach it."""
    near, far = _compressor(toxic), _compressor(ordinary)
    known: dict[bytes, int] = {}

    def distance(word: bytes) -> int:
        if (found := known.get(word)) is None:
            if len(known) >= _REMEMBERED:
                known.clear()
            window = b" " + word + _FILLER
            found = known[word] = len(far.compress(window)) - len(near.compress(window))
        return found

    def largest(text: str | None) -> tuple[int, int]:
        found = list(map(distance, windows(text))) or [-99]
        top = max(found)
        return top, found.count(top)

    return largest


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and ordinary texts each word occurs; the number of texts is under the empty word."""
    for batch in batches:
        counts = Counter(), Counter()
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
            counts[toxic].update({*windows(text.as_py()), b""})
        words = list(counts[0] | counts[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, pa.binary()), *(pa.array([c[w] for w in words], pa.int64()) for c in counts)], ["word", "ordinary", "toxic"])


def _typical_words(labelled: DataFrame) -> tuple[list[bytes], list[bytes]]:
    """The words of both dictionaries. A word is typical of toxic texts when the difference between its shares
    there and elsewhere is over 5 standard errors, and when a text that holds it is surely more often toxic than
    not. Neither depends on how many toxic texts use other words, so the words of a small language count too."""
    counts = (labelled.dropDuplicates(["text"]).mapInArrow(_document_counts, "word binary, ordinary long, toxic long")
              .groupBy("word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")))
    texts = counts.where(F.length("word") == 0).first()
    if not texts or not texts["ordinary"] or not texts["toxic"]:
        return [], []
    n0, n1 = texts["ordinary"], texts["toxic"]
    share = (F.col("ordinary") + F.col("toxic") + 0.5) / (n0 + n1 + 1)
    strength = (F.col("toxic") / n1 - F.col("ordinary") / n0) / F.sqrt(share * (1 - share) * (1 / n0 + 1 / n1))
    counts = counts.where(F.length("word") > 0).withColumn("strength", strength)
    # the lower end of Wilson's 95% interval for the toxic share of the texts with a word; four texts, all toxic, suffice
    n, z = F.col("ordinary") + F.col("toxic"), 1.96
    surely = (F.col("toxic") + z * z / 2 - z * F.sqrt(F.col("toxic") * F.col("ordinary") / n + z * z / 4)) / (n + z * z)
    strong = counts.where((F.col("strength") > 5) & (surely > 0.5)).orderBy(F.desc("strength"), "word").limit(WORDS).collect()
    toxic = [bytes(r["word"]) for r in strong]
    common = counts.where("strength <= 5").orderBy(F.desc("ordinary"), "word").limit(WORDS).collect()
    return toxic, [bytes(r["word"]) for r in common]


def _threshold(rows: list[tuple[int, int]]) -> float:
    """The distance from which a text is toxic: the best F1 over (distance, label) pairs."""
    distance, label = np.array(rows or [(0, 0)]).T
    def f1(t: int) -> float:
        return 2 * (label[distance >= t].sum()) / max((distance >= t).sum() + label.sum(), 1)
    return max(range(1, 20), key=f1) - 0.5


def toxicity(docs: DataFrame, labelled: DataFrame, most_labelled: int = 20_000) -> DataFrame:
    """The toxicity of every text: doc_id, score (0 to 1) and predicted (1 from 0.5).

    ``labelled`` (doc_id, toxic 0 or 1) names the texts to learn from; at most ``most_labelled`` of them are
    used, chosen by a hash of their id. Null and empty texts have no window and score near 0, and so do
    all texts when the labels lack one of the classes. Rows repeated under one id are scored each; an empty
    table gives no rows.
    """
    chosen = (labelled.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled))
    # the number of chosen labels is bounded, whatever the corpus
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").where("text is not null")
    toxic, ordinary = _typical_words(texts)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        largest = distances(toxic, ordinary)
        for batch in batches:
            found = [largest(text.as_py()) for text in batch.column("text")]
            top, n = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(top, pa.int64()), pa.array(n, pa.int64())], ["key", "distance", "times"])

    schema = "key long, distance long, times long"
    threshold = _threshold([(r["distance"], r["key"]) for r in texts.select(F.col("toxic").alias("key"), "text").mapInArrow(measured, schema).collect()]) if toxic else 1e3
    margin = F.col("distance") - threshold + 0.4 * (1 - 1 / F.col("times"))  # many such windows count a little more
    score = 1 / (1 + F.exp(-1.5 * margin))
    return docs.select("doc_id", "text").mapInArrow(measured, schema).select(
        F.col("key").alias("doc_id"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), "distance")
