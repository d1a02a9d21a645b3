"""Removal of lines whose template recurs across documents.

A template is a line with its fields left out. Every word holding a digit is a
field, as long as most words are none. In long lines one of eight parts may be a
field as well: such a line is sorted into two trees, by its leading and by its
trailing half, and as two lines that differ in one part share one of the halves,
only lines in a common leaf are grouped by all parts but one. Each line takes the
template it shares with most others. Of each template found in several documents,
only the first document keeps its lines. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gristmill.llm.storage import stored

PARTS = 8            # parts of a long line, one of which may be a field
MIN_WORDS = 5        # lines of fewer words without digits recur by chance and always stay
MIN_FIXED = 10       # words that must agree beside a differing part: shorter sentences differ by a word in what they say
LINE = ["line_key", "line_check"]


def _masked(line: Column) -> Column:
    """A line with every word that holds a digit replaced by ``*``."""
    clean = F.trim(line)
    return F.when(clean.rlike("[0-9]"), F.regexp_replace(clean, r"[^ ]*[0-9][^ ]*", "*")).otherwise(clean)


def line_keys(docs: DataFrame) -> DataFrame:
    """One row per line: its document and place, and if it can recur its keys; ``parts`` only for long lines."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                        F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    lines = lines.withColumn("masked", _masked(F.col("line"))).withColumn("words", F.split("masked", " "))
    n = F.size("words")
    # Words without a letter are no fixed words. They are left out only where some word starts with no letter.
    lettered = F.trim(F.regexp_replace("masked", r"(?<![^ ])[^\p{L} ]+(?![^ ])", ""))
    all_start_with_letters = ~F.concat(F.lit(" "), "masked").rlike(r" (?!\p{L})")
    lines = lines.withColumn("fixed", F.when(n < MIN_WORDS, 0).when(all_start_with_letters, n)
                                       .otherwise(F.size(F.split(lettered, " +"))))
    # Where a third of the words or more are numbers or signs, as in tables, the numbers are what the line says.
    lines = lines.withColumn("has_fields", F.col("fixed") * 3 > n * 2)
    lines = lines.withColumn("words", F.when(F.col("has_fields"), F.col("words"))
                                       .when(F.col("fixed") >= MIN_WORDS, F.split(F.trim("line"), " ")))
    ends = [F.shiftright(n * i, 3) for i in range(PARTS + 1)]   # eighths of the line
    parts = F.array(*(F.hash(n, F.slice("words", a + 1, b - a)) for a, b in zip(ends, ends[1:])))
    lines = lines.withColumn("parts", F.when(F.col("has_fields") & (F.col("fixed") - F.ceil(n / PARTS) >= MIN_FIXED), parts))
    # a long line is known by its parts, whose hashes are there already
    keys = [F.when(F.col("parts").isNotNull(), key("parts")).when(F.col("fixed") >= MIN_WORDS, key("words")).alias(name)
            for key, name in zip((F.xxhash64, F.hash), LINE)]
    return lines.select("doc_id", "text_key", "pos", *keys, "parts")


def _varied_lines(distinct: DataFrame) -> DataFrame:
    """The long lines that agree with another in all parts but one, each with one template they share."""
    part = [F.col("parts")[i] for i in range(PARTS)]
    half = PARTS // 2
    without = [F.xxhash64(F.lit(i), *part[:i], *part[i + 1:]) for i in range(PARTS)]
    leaves = F.array(F.struct(F.xxhash64(F.lit(0), *part[:half]).alias("leaf"), F.array(*without[half:]).alias("templates")),
                     F.struct(F.xxhash64(F.lit(1), *part[half:]).alias("leaf"), F.array(*without[:half]).alias("templates")))
    lines = distinct.where(F.col("parts").isNotNull()).select(*LINE, "first_doc", "last_doc", F.inline(leaves))
    shared_leaves = stored(lines.groupBy("leaf").count().where("count > 1").select("leaf"), "shared-leaves")
    lines = stored(lines.join(shared_leaves, "leaf")
                   .select(*LINE, "first_doc", "last_doc", F.explode("templates").alias("template")), "line-variants")
    sizes = lines.groupBy("template").agg(F.count("*").alias("lines")).where("lines > 1")
    return (lines.join(sizes, "template").groupBy(*LINE, "first_doc", "last_doc")
            .agg(F.max(F.struct("lines", "template"))["template"].alias("template")))


def recurring_lines(keys: DataFrame) -> DataFrame:
    """The keys of lines whose template recurs, with the document that keeps it."""
    distinct = (keys.where(F.col("line_key").isNotNull() & F.col("doc_id").isNotNull())
                .groupBy(*LINE, "parts").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")))
    distinct = stored(distinct, "line-templates")
    varied = stored(_varied_lines(distinct), "varied-lines")
    keepers = (varied.groupBy("template").agg(F.min("first_doc").alias("keeper"), F.max("last_doc").alias("last"))
               .where("keeper < last").drop("last"))
    same = distinct.where("first_doc < last_doc").select(*LINE, F.col("first_doc").alias("keeper"))
    return (same.unionByName(varied.join(keepers, "template").select(*LINE, "keeper"))
            .groupBy(*LINE).agg(F.min("keeper").alias("keeper")))


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with recurring lines removed from ``text``, and ``n_lines`` and ``n_dropped`` added.

    Needs the columns ``doc_id`` and ``text``; other columns pass through, also
    any named like this operator's own working columns, except that ``n_lines``
    and ``n_dropped`` are replaced. Lines end at LF; words are separated by
    spaces. The document with the smallest ``doc_id`` keeps its lines, and lines
    repeated only within one document stay. Texts that lose no line are returned
    unchanged. A null text stays null with no lines, an empty one has one empty
    line; documents without an id are never changed; rows that share an id count
    as one document.
    """
    source = docs.select("doc_id", "text")
    keys = stored(line_keys(source), "line-keys")
    drops = stored(recurring_lines(keys), "recurring-lines")
    flags = (keys.select("doc_id", "text_key", "pos", *LINE)
             .join(drops, LINE, "left")
             .select("doc_id", "text_key", F.struct("pos", (F.col("doc_id") > F.col("keeper")).alias("drop"))
                     .alias("flag"))
             .groupBy("doc_id", "text_key")
             .agg(F.collect_set("flag").alias("flags"))
             .where(F.exists("flags", lambda f: f["drop"]))
             .select(F.col("doc_id").alias("flag_doc"), F.col("text_key").alias("flag_text"),
                     F.transform(F.array_sort("flags"), lambda f: F.coalesce(f["drop"], F.lit(False)))
                     .alias("dropped_lines")))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    row_text = F.col("row.text")
    joined = rows.join(flags, (F.col("row.doc_id") == F.col("flag_doc"))
                       & (F.xxhash64(row_text) == F.col("flag_text")), "left")
    lines = F.split(row_text, "\n")
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.col("dropped_lines")[i]), "\n")
    own = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(
        *(F.when(F.col("dropped_lines").isNull(), row_text).otherwise(kept).alias(c) if c == "text"
          else F.col(f"row.`{c}`").alias(c) for c in own),
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size(F.filter("dropped_lines", lambda d: d)), F.lit(0)).cast("long").alias("n_dropped"))
