"""Runnable corpus jobs: each takes a SparkSession and the folder of tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``pages`` (page_id, url, html) and ``embeddings``
(vec_id, embedding), one Parquet table each.  Every job works on all rows and
whole texts and returns one row per document, page or query result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import (centroid_clusters, fill_in_middle, jaccard_join, language_id, line_dedup, mixing, packing, quality_classifier,
                          quality_rules, secret_scan, top_k, url_filter, warc)

URL_RULES = (
    url_filter.UrlRule("com", "/", url_filter.ALLOW),
    url_filter.UrlRule("example.com", "/en/", url_filter.BLOCK),
    url_filter.UrlRule("www.example.com", "/en/", url_filter.ALLOW),
    url_filter.UrlRule("net", "/es/", url_filter.BLOCK),
    url_filter.UrlRule("net", "/fr/", url_filter.BLOCK),
)
#: A score from which a document counts as good.
GOOD_SCORE = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _held_out(key: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the part of the ids that no model learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == part, F.lit(False))


def tokenizer_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge every document by the quality rules and keep what was measured."""
    ledger = quality_rules.build_ledger(_table(spark, source_dir, "documents"))
    base = quality_rules.passes(F.col("failed"), quality_rules.BASE_POLICY)
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", (~base).alias("base_failed"),
                         quality_rules.passes(F.col("failed"), quality_rules.STRICT_POLICY).alias("kept"), F.col("failed").alias("failed_rules"))


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page by its url: by the list where it applies, else by its path template."""
    judged = url_filter.judge_urls(_table(spark, source_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "template", "purity")


def page_archive_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page as a WARC record, equal payloads once, and list the records read back."""
    records = warc.archive_round_trip(_table(spark, source_dir, "pages"), with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents that share three quarters of their five-word shingles."""
    return jaccard_join.similar_groups(_table(spark, source_dir, "documents"))


def document_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document's quality with a model learned from labelled ones, a fifth of the ids held out."""
    docs, held_out = _table(spark, source_dir, "documents"), _held_out("doc_id", 5, 0)
    model = quality_classifier.train(docs, _table(spark, source_dir, "labels"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_classifier.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best inner products for every fiftieth vector, among all vectors."""
    return top_k.top_k(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much the mix to target weights takes of every document."""
    mixed = mixing.mix_sources(_table(spark, source_dir, "documents"))
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken", "copies")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find passwords, keys and tokens in every document."""
    found = _table(spark, source_dir, "documents").select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    fixed = F.filter("found", lambda s: s["kind"] != secret_scan.NAMED)
    return found.select("doc_id", count(secret_scan.ASSIGN), count(secret_scan.ACCESS), count(secret_scan.HEX),
                        F.sha2(secret_scan.spans_text(fixed).cast("binary"), 256).alias("base_sha256"),
                        secret_scan.spans_text(F.col("found")).alias("spans"))


def packed_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into token sequences and list the pieces with checksums of their ids."""
    pieces = packing.pack_documents(_table(spark, source_dir, "documents"), tokenizer_path(tokenizer_dir))
    return packing.with_checksums(pieces)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict every document's language from samples of labelled ones, a quarter of the ids held out."""
    docs, held_out = _table(spark, source_dir, "documents"), _held_out("doc_id", 4, 2)
    dictionaries = language_id.learn_dictionaries(docs, ~held_out)
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify_languages(F.col("text"), dictionaries).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score", "found.reliable")


def rearranged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rearrange every document for learning to fill gaps, with checksums of the output and of the text restored from it."""
    made = fill_in_middle.rearrange(_table(spark, source_dir, "documents"))
    restored = fill_in_middle.restore(F.col("output"), F.col("form"))
    return made.select("row.doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(restored.cast("binary"), 256).alias("restored_sha256"))


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster of every vector around 40 centroids, with its distance and how tight the clusters are."""
    found = centroid_clusters.describe(*centroid_clusters.cluster_vectors(_table(spark, source_dir, "embeddings")))
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many lines of every document are repeated in others and dropped, with a checksum of what stays."""
    kept = line_dedup.drop_repeated_lines(_table(spark, source_dir, "documents"))
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
