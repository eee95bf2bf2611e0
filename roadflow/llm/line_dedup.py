"""Remove passages that repeat across a corpus: three consecutive lines, or fewer that hold many words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Lines in a window.
WINDOW = 3
#: Shorter windows count from this many words.
LONG = 50


def _windows(lines: Column) -> Column:
    """pos, width and a 128-bit key of each window of consecutive lines, without blank and short ones."""
    def of(width: int) -> Column:
        def window(i: Column) -> Column:
            parts = [F.get(lines, i + k) for k in range(width)]
            text = F.concat_ws(" ", *parts)
            counts = F.concat(*parts).rlike(r"\S")
            if width < WINDOW:  # words are only counted where so many can stand
                counts = (F.length(text) >= 2 * LONG - 1) & (F.regexp_count(text, F.lit(r"\S+")) >= LONG)
            return F.when(counts, F.struct(i.alias("pos"), F.lit(width).alias("width"), F.xxhash64(F.lit(1), *parts).alias("a"), F.xxhash64(F.lit(2), *parts).alias("b")))

        starts = F.when(F.size(lines) >= width, F.sequence(F.lit(0), F.size(lines) - width)).otherwise(F.array().cast("array<int>"))
        return F.filter(F.transform(starts, window), lambda w: w.isNotNull())

    return F.concat(*(of(width) for width in range(1, WINDOW + 1)))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with later copies of repeated windows cut from its text.

    A window is three lines, or one or two that hold at least 50 words.

    Lines end at ``\\n``. A window that occurs more than once in the corpus stays where it occurs first
    (by doc_id, then position); elsewhere its lines go, and overlapping windows remove their union.
    Adds n_lines and n_removed (long). Short texts of fewer than three lines and windows of blank lines stay
    as they are; a null text stays null with 0 lines; rows repeated under one id with one text count as
    one document. Other columns of ``docs`` don't matter and are not returned.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"), F.split("text", "\n", -1).alias("lines"))
    windows = texts.select("doc_id", "text_key", F.explode(_windows(F.col("lines"))).alias("w")).select(
        "doc_id", "text_key", "w.pos", "w.width", F.struct("w.width", "w.a", "w.b").alias("key"))
    place = F.struct("doc_id", "text_key", "pos")
    # counts are combined before the shuffle, so a passage found everywhere is a row per task here
    repeated = (windows.groupBy("key").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                .where(~F.col("first").eqNullSafe(F.col("last"))).select("key", "first"))
    later = (windows.join(repeated, "key").where(~place.eqNullSafe(F.col("first")))
             .select("doc_id", "text_key", F.explode(F.sequence("pos", F.col("pos") + F.col("width") - 1)).alias("line"))
             .groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set("line")).alias("cut")))
    n = F.size("lines")
    hits = F.size("cut")

    def between(j: Column) -> Column:
        """The lines after cut line j - 1 and before cut line j."""
        start = F.when(j == 0, 0).otherwise(F.get("cut", j - 1) + 1)
        end = F.when(j == hits, n).otherwise(F.get("cut", j))
        return F.slice("lines", start + 1, F.greatest(end - start, F.lit(0)))

    kept = F.flatten(F.transform(F.sequence(F.lit(0), hits), between))
    t, c = texts.alias("t"), later.alias("c")
    joined = t.join(c, F.col("t.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.col("t.text_key") == F.col("c.text_key")), "left").select("t.doc_id", "t.text", "t.lines", "c.cut")
    left = F.when(F.col("cut").isNotNull(), kept)
    return joined.withColumn("left", left).select(
        "doc_id",
        F.when(F.col("cut").isNull(), F.col("text")).otherwise(F.array_join("left", "\n")).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(n).cast("long").alias("n_lines"),
        F.when(F.col("cut").isNull(), 0).otherwise(n - F.size("left")).cast("long").alias("n_removed"))
