"""Network address lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_address(line: Column) -> Column:
    """Strip leading and trailing spaces, CR and no-break spaces, then lower-case.

    No other normalisation: leading zeros and IPv6 compression stay as written.
    """
    return F.lower(F.regexp_replace(line, r"^[ \r\u00a0]+|[ \r\u00a0]+$", ""))
