"""Group spelling variants: words that differ by one character, found with an index of variable-length grams.

1. Every gram of 2 to MOST_GRAM characters of the vocabulary is counted. The gram dictionary keeps all pairs of
   characters, and longer grams only where they are common.
2. A word is decomposed into the longest dictionary grams that start at its characters, without those that an
   earlier one covers. Common pairs thus give way to longer, rarer grams.
3. One edit touches only the grams near it. The word's bound is the most grams that any single edit can affect;
   a near word shares all others. So two near words share one of their rarest ``bound + 1`` grams, and only these
   short lists are merged. Every pair that they give is verified.

Gram lengths are held to less than half the shorter word, so that some gram always survives an edit.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from roadflow.session import staged

LEAST_LENGTH = 7
MOST_GRAM = 6
#: A longer gram is in the dictionary if it is one in at most so many; there are then no more of each length.
COMMON = 1 << 15


class Grams(NamedTuple):
    """Each gram's rank, rarest first, and the proper beginnings and endings of grams by the longest gram allowed."""
    rank: dict[str, int]
    begins: dict[str, int]
    ends: dict[str, int]


def gram_dictionary(counts: dict[str, int]) -> Grams:
    """The dictionary of counted grams. begins and ends hold the length of the shortest gram that a part begins or ends."""
    begins: dict[str, int] = {}
    ends: dict[str, int] = {}
    for gram in counts:
        for k in range(1, len(gram)):
            begins[gram[:k]] = min(begins.get(gram[:k], MOST_GRAM + 1), len(gram))
            ends[gram[k:]] = min(ends.get(gram[k:], MOST_GRAM + 1), len(gram))
    ordered = sorted(counts, key=lambda gram: (counts[gram], gram))
    return Grams({gram: k for k, gram in enumerate(ordered)}, begins, ends)


def decomposed(word: str, grams: Grams, longest: int) -> list[tuple[int, int]]:
    """(start, end) of the word's variable-length grams of up to ``longest`` characters, in order."""
    out, covered = [], 0
    for start in range(len(word) - 1):
        end = min(start + longest, len(word))
        while end > start + 2 and word[start:end] not in grams.rank:
            end -= 1
        if end > covered:
            out.append((start, end))
            covered = end
    return out


def most_affected(word: str, parts: list[tuple[int, int]], grams: Grams, longest: int) -> int:
    """The most of the word's grams that one inserted, deleted or replaced character can affect.

    A gram left of the edit survives unless a dictionary gram could now run from its start, or from before it,
    across the edit; one on the right, unless a dictionary gram could end with all text between the edit and the
    gram's end.
    """
    most, size = 0, len(word)
    starts, ends = zip(*parts)  # both ascend
    for at in range(size + 1):
        # the first start from which a gram could run across the place before character ``at``
        first = max(at - longest + 1, 0)
        while first < at - 1 and grams.begins.get(word[first:at], MOST_GRAM + 1) > longest:
            first += 1
        left = min(bisect_left(starts, first), bisect_right(ends, at))
        for after in {at, min(at + 1, size)}:  # inserted before character ``at``; that character replaced or deleted
            near, far = bisect_left(starts, after), bisect_left(ends, after + longest)
            right = len(parts) - max(near, far) + sum(grams.ends.get(word[after:end], MOST_GRAM + 1) > longest for end in ends[near:far])
            most = max(most, len(parts) - left - right)
    return most


def rarest_grams(word: str, grams: Grams, shorter: int) -> list[tuple[int, int]]:
    """(rank, start) of the grams of which a near word shares one, if the shorter of both has ``shorter`` characters."""
    longest = min(MOST_GRAM, (shorter - 1) // 2)
    parts = decomposed(word, grams, longest)
    return sorted((grams.rank[word[a:b]], a) for a, b in parts)[:most_affected(word, parts, grams, longest) + 1]


def _dictionary(words: DataFrame) -> dict[str, int]:
    """Counts of all pairs of characters and of the common longer grams: at most COMMON of each length."""
    size = F.char_length("word")
    places = words.select("word", F.explode(F.sequence(F.lit(2), F.lit(MOST_GRAM))).alias("width")).where(size >= F.col("width"))
    grams = places.select("width", F.explode(F.transform(
        F.sequence(F.lit(1), size - F.col("width") + 1), lambda k: F.substring("word", k, F.col("width")))).alias("gram"))
    counted = staged(grams.groupBy("width", "gram").agg(F.count("*").alias("n")), "spelling")
    least = counted.where("width = 2").select(F.sum("n") / COMMON).scalar()  # one bound, so that all parts of a kept gram are kept
    kept = counted.where((F.col("width") == 2) | (F.col("n") >= least)).select("gram", "n").toArrow()
    return dict(zip(kept["gram"].to_pylist(), kept["n"].to_pylist()))


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of distinct ``words`` (word, n) that one edit parts, once each way: word, near, near_n."""
    spark = words.sparkSession
    shared = spark.sparkContext.broadcast(gram_dictionary(_dictionary(words)))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()):
                letters = sum({1 << ord(letter) % 63 for letter in word})
                for longer in (False, True):  # than the other word of the pair
                    if (shorter := len(word) - longer) < LEAST_LENGTH:
                        continue
                    for rank, start in rarest_grams(word, shared.value, shorter):
                        # equal keys of different grams would only cost a comparison
                        for place in {start, max(start - longer, 0)}:
                            rows.append((rank << 40 ^ shorter << 20 ^ place, longer, letters, word, n))
            kinds = pa.int64(), pa.bool_(), pa.int64(), pa.string(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows) if rows else ((),) * 5, kinds)],
                                             ["key", "longer", "letters", "word", "n"])

    held = staged(words.mapInArrow(keys, "key long, longer boolean, letters long, word string, n long"), "spelling")
    other = held.toDF("key", "near_longer", "near_letters", "near", "near_n")
    # one edit takes at most one letter from a word's set and adds at most one
    met = (held.where("not longer").join(other, "key").where("near_longer or word < near")
           .where(F.bit_count(F.col("letters").bitwiseXOR(F.col("near_letters"))) <= 2))
    pairs = staged(met.where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n").distinct(), "spelling")
    return pairs.select("word", "near", "near_n").union(pairs.select("near", "word", "n"))


def spelling_variants(counted: DataFrame, factor: int = 10, least: int = 2) -> DataFrame:
    """What each word is a variant of, from ``counted`` words (word, n): word, form, root, n, n_near, form_n.

    Counts of repeated rows add up; words of under LEAST_LENGTH characters, or found fewer than ``least`` times,
    are left out, null among them. Two words are near if one character inserted, deleted or replaced turns one
    into the other. A word's form is its near word with the largest n, of equals the first in code-point order,
    if that n is at least ``factor`` (over 1) times the word's own; root is where following forms ends. An empty table
    gives no rows.
    """
    words = staged(counted.where(F.char_length("word") >= LEAST_LENGTH).groupBy("word").agg(F.sum("n").cast("long").alias("n"))
                   .where(F.col("n") >= least), "spelling")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= factor * F.col("n")
    found = staged(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "spelling")

    # each round doubles the steps that ``root`` has taken; n grows tenfold a step, so there are few
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.toDF("root", "next")
        roots = staged(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
