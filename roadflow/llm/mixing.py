"""Mix the sources of a corpus to target weights with hash-threshold histograms.

Every document has a fixed pseudo-random position in its source, the hash of its id. A source gives
whole copies of all its documents plus one more copy of those below a position threshold. The threshold
comes from nested histograms: words are summed by source and hash bucket, the bucket in which the budget
runs out is split again, and so on. No document is ever sorted, and a source of any size costs one
partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from roadflow.llm.frames import word_count
from roadflow.session import staged

#: Bits of the hash that each level of the histogram resolves, and the number of levels.
LEVEL_BITS = 12
LEVELS = 3


def position(doc_id: Column, seed: int = 0) -> Column:
    """A document's place in its source: a hash of its id with LEVEL_BITS * LEVELS bits."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 64 - LEVEL_BITS * LEVELS)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeat: int = 3) -> DataFrame:
    """Target words of every source, from rows (source, source_size).

    Sources in code-point order, null last, weigh ``weights`` in turn and share the sum of all sizes.
    A target stops at ``max_repeat`` times its source; the excess goes to the others by weight until
    none is above its limit. Taken by rising limit per weight, the sources at their limit come first,
    so running sums find them all in one pass.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sizes.select("source", "source_size", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1).alias("weight"))
    limit = F.col("source_size") * F.lit(float(max_repeat))
    before = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    shared = weighed.select(
        "*", limit.alias("limit"),
        (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))).alias("left"),
        (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))).alias("left_weight"))
    full = F.col("left") / F.col("left_weight") * F.col("weight") >= F.col("limit")
    # the first source below its limit has seen every full one before it: its share per weight holds for the rest
    first_open = F.max(F.when(~F.col("full"), F.struct(F.col("left_weight"), (F.col("left") / F.col("left_weight")).alias("level")))).over(everything)
    return shared.withColumn("full", full).select(
        "source", "source_size",
        F.when(F.col("full"), F.col("limit")).otherwise(first_open["level"] * F.col("weight")).alias("target"))


def _narrowed(sized: DataFrame, cuts: DataFrame, level: int) -> DataFrame:
    """Split each source's boundary bucket: (source, bucket, left, bucket_size) one level deeper."""
    depth = LEVEL_BITS * (LEVELS - level)
    inside = sized.alias("d").join(
        cuts.alias("c"),
        F.col("d.source").eqNullSafe(F.col("c.source")) & (F.shiftright("d.position", depth + LEVEL_BITS) == F.col("c.bucket")))
    hist = inside.groupBy("c.source", "c.left", F.shiftright("d.position", depth).alias("bucket")).agg(F.sum("d.size").alias("bucket_size"))
    upto = F.sum("bucket_size").over(Window.partitionBy("source").orderBy("bucket"))
    found = F.min(F.when(F.col("upto") > F.col("left"), F.struct("bucket", "upto", "bucket_size")))
    return (hist.withColumn("upto", upto).groupBy("source", "left").agg(found.alias("at"))
            .where(F.col("at").isNotNull())
            .select("source", F.col("at.bucket").alias("bucket"),
                    (F.col("left") - F.col("at.upto") + F.col("at.bucket_size")).alias("left"),
                    F.col("at.bucket_size").alias("bucket_size")))


def mixing_plan(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeat: int = 3) -> DataFrame:
    """One row per source: source_size, target, whole copies of every document, and the position below which one more is taken.

    ``sized`` has a row per document: source, position, size. The last histogram level holds about one
    document per bucket; the boundary bucket is taken when that brings the source nearer to its target.
    """
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeat)
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("copies", F.least(copies, F.lit(max_repeat)))
    cuts = plan.where("copies < %d and source_size > 0" % max_repeat).select(
        "source", F.lit(0).cast("long").alias("bucket"), (F.col("target") - F.col("copies") * F.col("source_size")).alias("left"))
    for level in range(1, LEVELS + 1):
        cuts = _narrowed(sized, cuts, level)
    cuts = cuts.select(F.col("source").alias("cut_source"),
                       (F.col("bucket") + (F.col("left") * 2 >= F.col("bucket_size")).cast("long")).alias("cut"))
    return (plan.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left")
            .select("source", "source_size", "target", "copies", F.coalesce("cut", F.lit(0)).alias("cut")))


def _copies(position_of: Column, plan: str) -> Column:
    return (F.col(f"{plan}.copies") + (position_of < F.col(f"{plan}.cut")).cast("long")).cast("long")


def sized_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """(doc_id, source, position, size in words) of every document, staged so that texts are read once."""
    return staged(docs.select("doc_id", "source", position(F.col("doc_id"), seed).alias("position"),
                              word_count(F.col("text")).alias("size")), "mixing")


def mixture(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeat: int = 3, seed: int = 0) -> DataFrame:
    """What the mix takes of every document: doc_id, source, size, source_size, target, copies, taken.

    ``taken`` is the document's words times its copies (0 to ``max_repeat``). Null texts and texts
    without words have size 0; rows repeated under one id are decided alike; a null source is a source
    of its own; an empty table gives no rows. The same input gives the same mix.
    """
    sized = sized_documents(docs, seed)
    plan = staged(mixing_plan(sized, weights, max_repeat), "mixing")
    return sized.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source"))).select(
        "d.doc_id", "d.source", "d.size", "p.source_size", "p.target",
        _copies(F.col("d.position"), "p").alias("copies"),
        (F.col("d.size") * _copies(F.col("d.position"), "p")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeat: int = 3, seed: int = 0) -> DataFrame:
    """The mixed corpus itself: each document's row as often as the mix takes it, with the columns of ``docs``."""
    plan = staged(mixing_plan(sized_documents(docs, seed), weights, max_repeat), "mixing")
    taken = docs.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
    times = _copies(position(F.col("d.doc_id"), seed), "p")
    return taken.select("d.*", F.explode(F.array_repeat(F.lit(0), times.cast("int"))).alias("copy of the mix")).drop("copy of the mix")
