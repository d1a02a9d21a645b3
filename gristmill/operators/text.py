"""Text analytics over line tables ``(file, line_no, line)``.

Counting is always a built-in aggregate, which Spark splits into a map-side
partial count and a final count after the shuffle, so a very frequent word or
address costs one partial row per task rather than one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gristmill.functions.addresses import normalize_address
from gristmill.functions.lines import directory_of, strip_cr
from gristmill.functions.scores import reject_reason, score_name, score_value
from gristmill.functions.tokens import routing_bucket, tokens


def words(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per token occurrence (``word``), with the ``keep`` columns."""
    return lines.select(*keep, F.explode(tokens(F.col("line"))).alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of each distinct token."""
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_routed(lines: DataFrame) -> DataFrame:
    """Word counts with ``bucket`` 0 for words containing a lowercase 's', else 1."""
    return word_count(lines).withColumn("bucket", routing_bucket(F.col("word")))


def word_count_by_directory(lines: DataFrame) -> DataFrame:
    """Occurrences of each token per source directory (file path up to the last '/')."""
    return (words(lines, "file").groupBy(directory_of(F.col("file")).alias("directory"), "word")
            .agg(F.count(F.lit(1)).alias("count")))


def word_document_frequency(lines: DataFrame) -> DataFrame:
    """Per token: the number of files it occurs in and its total occurrences.

    Counted per (word, file) first, so the distinct-file count needs no
    per-word set of files.
    """
    per_file = words(lines, "file").groupBy("word", "file").agg(F.count(F.lit(1)).alias("_n"))
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files"), F.sum("_n").alias("count"))


def top_words(lines: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent tokens, ties by word; ranked 1..n."""
    top = word_count(lines).orderBy(F.desc("count"), F.asc("word")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word")))
    return top.select(rank.alias("rank"), "word", "count")


def line_count(lines: DataFrame) -> DataFrame:
    """The number of lines, blank ones included; one row holding 0 for empty input."""
    return lines.agg(F.count(F.lit(1)).alias("lines"))


def dedup_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines (one trailing CR removed), compared byte for byte."""
    return lines.select(strip_cr(F.col("line")).alias("line")).distinct()


def addresses(lines: DataFrame) -> DataFrame:
    """Normalised non-blank addresses with their file."""
    return (lines.select("file", normalize_address(F.col("line")).alias("address"))
            .filter(F.col("address") != ""))


def address_counts(lines: DataFrame) -> DataFrame:
    """Per address: lines holding it and distinct files holding it."""
    per_file = addresses(lines).groupBy("address", "file").agg(F.count(F.lit(1)).alias("_n"))
    return per_file.groupBy("address").agg(F.sum("_n").alias("count"), F.count(F.lit(1)).alias("files"))


def score_lines(lines: DataFrame) -> DataFrame:
    """Score lines with one trailing CR removed and their reject reason (null if accepted)."""
    line = strip_cr(F.col("line"))
    return lines.select("file", "line_no", line.alias("line")).withColumn("reason", reject_reason(F.col("line")))


def accepted_scores(lines: DataFrame) -> DataFrame:
    """``name`` and int ``score`` of every accepted line."""
    return (score_lines(lines).filter(F.col("reason").isNull())
            .select(score_name(F.col("line")).alias("name"), score_value(F.col("line")).alias("score")))


def score_rejects(lines: DataFrame) -> DataFrame:
    """Lines skipped or rejected by the score jobs, with reason blank, no_tab or bad_score."""
    return score_lines(lines).filter(F.col("reason").isNotNull())


def best_score_per_name(lines: DataFrame) -> DataFrame:
    """Per name: best score and accepted lines."""
    return accepted_scores(lines).groupBy("name").agg(F.max("score").alias("best_score"),
                                                      F.count(F.lit(1)).alias("lines"))


def top_distinct_scores(scores: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` largest distinct scores, each with its greatest name, in ascending order.

    Grouping by score collapses ties before the ordered limit, which Spark runs
    as a per-task top-n followed by a single merge of n rows per task.
    """
    best = scores.groupBy("score").agg(F.max("name").alias("name"))
    return best.orderBy(F.desc("score")).limit(n).select("name", "score").orderBy("score")


def top_n_scores(lines: DataFrame, n: int = 2) -> DataFrame:
    return top_distinct_scores(accepted_scores(lines), n)


def word_index(lines: DataFrame) -> DataFrame:
    """For each word and file holding it: its occurrences, and the numbers of the lines that hold it."""
    return (words(lines, "file", "line_no").groupBy("word", "file")
            .agg(F.count(F.lit(1)).alias("count"), F.array_sort(F.collect_set("line_no")).alias("lines")))


def write_word_index(index: DataFrame, output: str) -> None:
    """Store an index as Parquet sorted by word over many files, so a lookup reads few row groups."""
    index.repartitionByRange("word").sortWithinPartitions("word", "file").write.parquet(output)


def files_with_words(index: DataFrame, wanted: list[str]) -> DataFrame:
    """The files that hold all the words given."""
    return (index.filter(F.col("word").isin(wanted)).groupBy("file").agg(F.count_distinct("word").alias("n"))
            .filter(F.col("n") == len(set(wanted))).select("file"))
