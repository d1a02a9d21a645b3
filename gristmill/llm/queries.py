"""The operators applied to a folder of Parquet tables.

Each function takes the session and the folder and returns a row per document,
vector or record, with digests in place of long results so that runs compare easily.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.llm import (bpe_chunks, decontaminate, language_id, line_templates, ngram_join, passage_quality,
                           secret_scan, token_alignment, token_files, trie_counts, vector_links)
from gristmill.session import work_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    coded = bpe_chunks.encode_documents(table(spark, tables_dir, "documents"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in benchmark passages."""
    hits = decontaminate.benchmark_hits(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"),
                                        with_spans=False)
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def _held_out() -> Column:
    """A quarter of all documents, told by their id, from which no label is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is never trained on."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.fit(docs.where(~_held_out()))
    return (language_id.identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", _held_out().alias("held_out"), "lang_pred", "score"))


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of near duplicates of every document."""
    return ngram_join.near_duplicates(table(spark, tables_dir, "documents"))


def lines_without_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without recurring lines."""
    return line_templates.drop_recurring_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every embedding, whatever its label."""
    return vector_links.near_vectors(table(spark, tables_dir, "embeddings"))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from the token files."""
    path = work_dir(spark, "token-files")
    token_files.write_tokens(table(spark, tables_dir, "documents"), path)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def _is_kind(kind: int) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    found = secret_scan.find_secrets(table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] < secret_scan.KINDS.index("random"))
    *counts, n_random = (F.size(F.filter("spans", _is_kind(k))).cast("long").alias(f"n_{name}")
                         for k, name in enumerate(secret_scan.KINDS))
    return found.select("doc_id", *counts, F.sha2(secret_scan.joined(base).cast("binary"), 256).alias("base_sha256"),
                        secret_scan.joined(F.col("spans")).alias("spans"), n_random)


def unigram_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens and words of every document."""
    return trie_counts.token_counts(table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is never trained on."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = passage_quality.fit(docs, table(spark, tables_dir, "labels").where(~_held_out()))
    return passage_quality.score_quality(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score", "predicted")


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    found = token_alignment.align_tokens(table(spark, tables_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
