"""A corpus pipeline from raw documents to token statistics.

``STAGES`` lists the stages in order. Each takes the session, the documents kept
so far and the folder of tables, and all but the last return documents again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.llm import bpe_chunks, decontaminate, language_id, line_templates, ngram_join
from gristmill.llm.queries import table
from gristmill.llm.storage import stored


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no recognisable language; fill in missing language labels.

    Where no document has a label, no language is known and all documents stay.
    """
    model = language_id.fit(docs)
    if not model["languages"]:
        return docs
    found = language_id.identify_languages(docs, model)
    return (found.where(F.col("lang_pred") != language_id.UNDETERMINED)
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines kept in an earlier document, and documents of which nothing else is left.

    Near duplicates count as one document here: they would otherwise be cut down to
    the lines in which they differ, and the next stage could not tell them as copies.
    Everything runs as DataFrame expressions.
    """
    copies = (ngram_join.near_duplicate_classes(docs).where("doc_id <> class_id")
              .select(F.col("doc_id").alias("copy"), F.col("class_id").alias("original")))
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("document")
    grouped = (docs.select(others, "text").join(copies, F.col("document.doc_id") == F.col("copy"), "left")
               .select("document", "text", F.coalesce("original", "document.doc_id").alias("doc_id")))
    found = line_templates.drop_recurring_lines(grouped).where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    length = F.when(F.col("n_dropped") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(
        F.col("document.n_chars"))
    return found.select(*(F.col("text") if c == "text" else length.alias(c) if c == "n_chars"
                          else F.col(f"document.`{c}`").alias(c) for c in docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates."""
    surplus = ngram_join.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(surplus, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    hits = decontaminate.benchmark_hits(docs, table(spark, tables_dir, "benchmark"), with_spans=False)
    return docs.join(hits.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers, and their number."""
    return bpe_chunks.encode_documents(docs).select(
        "doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("language identification", identify_language),
    ("recurring lines", drop_recurring_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each reading what the one before it wrote."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
