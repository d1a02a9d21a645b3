"""name<TAB>score lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gristmill.functions.lines import is_blank

INT32_PATTERN = r"^[+-]?[0-9]+$"


def score_name(line: Column) -> Column:
    """Text before the first tab."""
    return F.substring_index(line, "\t", 1)


def score_text(line: Column) -> Column:
    """Text after the first tab, trimmed of spaces."""
    return F.trim(F.try_element_at(F.split(line, "\t", 2), F.lit(2)))


def score_value(line: Column) -> Column:
    """The int32 score, or null if the text after the tab is not one.

    Digits are parsed as a 64-bit number first so that values beyond the
    int32 range (or beyond int64) come out null rather than wrapping.
    """
    text = score_text(line)
    wide = F.when(text.rlike(INT32_PATTERN) & (F.length(F.regexp_replace(text, "^[+-]?0*", "")) <= 10),
                  text.try_cast("bigint"))
    return F.when(wide.between(-2147483648, 2147483647), wide.cast("int"))


def reject_reason(line: Column) -> Column:
    """'blank', 'no_tab', 'bad_score' or null for an accepted line."""
    return (F.when(is_blank(line), F.lit("blank"))
            .when(~line.contains("\t"), F.lit("no_tab"))
            .when(score_value(line).isNull(), F.lit("bad_score")))
