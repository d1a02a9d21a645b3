"""Text jobs over a folder holding ``word_lines``, ``ip_lines`` and ``score_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gristmill.operators import sketches as sk
from gristmill.operators import text as t
from gristmill.plans.tables import read_table


def _words(spark, d):
    return read_table(spark, d, "word_lines")


def _ips(spark, d):
    return read_table(spark, d, "ip_lines")


def _scores(spark, d):
    return read_table(spark, d, "score_lines")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.word_count(_words(spark, tables_dir))


def word_count_by_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.word_count_by_directory(_words(spark, tables_dir))


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.word_document_frequency(_words(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.top_words(_words(spark, tables_dir), 20)


def line_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.line_count(_words(spark, tables_dir))


def dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.dedup_lines(_ips(spark, tables_dir))


def address_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.address_counts(_ips(spark, tables_dir))


def top_n_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.top_n_scores(_scores(spark, tables_dir), 2)


def score_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.score_rejects(_scores(spark, tables_dir))


def best_score_per_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.best_score_per_name(_scores(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sk.approx_distinct_words(_words(spark, tables_dir))


def approx_distinct_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sk.approx_distinct_addresses(_ips(spark, tables_dir))


def heavy_hitter_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sk.heavy_hitter_words(_words(spark, tables_dir))


def word_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.word_index(read_table(spark, tables_dir, "word_lines"))
