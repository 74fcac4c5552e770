"""One function per corpus query: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.config import prepare_session
from viewtally.llm import (
    boilerplate, byte_pairs, decontaminate, hard_negatives, quality, repeated_passages, sharding, simhash, suffix_levels,
    toxicity, warc, whitening, word_pairs)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return prepare_session(spark).read.parquet(f"{tables_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents to 16 shards in a reproducible random order."""
    return sharding.document_shards(spark, _table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document and judge it by the limits usual for its language and source."""
    return quality.judge(spark, _table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lang", "source")


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    documents, benchmark = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    found = decontaminate.contamination(decontaminate.find_benchmark_text(spark, documents, benchmark, ["doc_id"]))
    return found.select("row.doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode the tokens, and return digests of both."""
    documents = _table(spark, tables_dir, "documents")
    vocabulary = byte_pairs.load(spark)
    encoded = byte_pairs.encode(documents, vocabulary, ["doc_id"]).select(
        "row.doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"))
    return byte_pairs.decode(encoded, vocabulary, ["doc_id", "n_tokens", "ids_sha256"]).select(
        "row.*", F.sha2("decoded", 256).alias("decoded_sha256"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; labels of a fifth of the ids are never learnt from."""
    documents, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    scored = toxicity.score(spark, documents, toxicity.fit(documents, labels), ["doc_id"])
    return scored.select("row.doc_id", toxicity.is_held_out(F.col("row.doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that five or more sources share."""
    cleaned = boilerplate.remove_shared_lines(_table(spark, tables_dir, "documents"))
    return cleaned.select("row.doc_id", "n_lines", "n_removed", "text")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives and list the captures found there in global order."""
    return warc.archive_pages(spark, _table(spark, tables_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
        "url_key", "captured_at", "archive", "record_start")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(spark, _table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_without_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and digest of every document without the 13-word runs that earlier documents have."""
    cut = repeated_passages.remove_repeated_passages(spark, _table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def documents_without_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and digest of every document without the 50-byte strings that earlier documents have."""
    cut = suffix_levels.remove_repeated_strings(spark, _table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("text", 256).alias("kept_sha256"))


def word_token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with the lower-case vocabulary, decode the tokens, and return digests of both."""
    documents = _table(spark, tables_dir, "documents")
    coded = word_pairs.round_trip(documents, word_pairs.load(spark), ["doc_id"])
    return coded.select("row.doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for each hundredth vector; a seventh of the labels is moved on by one first."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = _table(spark, tables_dir, "embeddings").select("vec_id", label.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives.mine(spark, rows, F.col("vec_id") % 100 == 0, lambda c: F.floor(256 * c))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector on the 32 strongest principal components, each scaled to unit variance."""
    rows = _table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return whitening.whiten(spark, rows, lambda c: F.floor(64 * c) + 1000000).select(
        "row.vec_id", "component", "n", F.col("deviation").try_cast("long").alias("deviation"), "whitened", "explained", "identity_error")
