"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadflow.llm import (bpe, exact_dedup, filter_audit, hidden_markov, line_dedup, mixing, near_dedup, page_text,
                          perplexity, repeated_passages, toxicity)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the line passages that an earlier document or place already has."""
    return line_dedup.remove_repeated_lines(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the training mix takes, at weights 5, 2, 1 over the sources."""
    return mixing.mixture(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays of every group of texts equal but for white space."""
    return exact_dedup.exact_copies(_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, at a similarity of 0.75 over five-word shingles."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    return token_digests(bpe.decoded(bpe.encoded(_table(spark, folder, "documents"))))


def token_digests(rows: DataFrame) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 in hex of the ids in decimal, joined by commas, and of the decoded bytes."""
    return rows.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics and the perplexity verdict on every document."""
    return perplexity.quality(_table(spark, folder, "documents"))


def language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a language model learnt from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return hidden_markov.language_model_scores(_table(spark, folder, "documents"), held_out)


def toxic_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learnt from the labels of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scores = toxicity.toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted", "distance")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.main_texts(_table(spark, folder, "pages"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left without the passages of 100 bytes that came earlier, and a digest of it."""
    return repeated_passages.without_repeated_passages(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in every order of applying them."""
    return filter_audit.corpus_filter_audit(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
