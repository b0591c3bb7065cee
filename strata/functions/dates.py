"""Date parsing for text dates in the raw extracts.

Parsing never raises: text that is not the expected shape, or that names no
real calendar day, gives NULL.  The shape is checked with an anchored regular
expression (``\\z`` so that a trailing newline does not match); a cast of the
``yyyy-M-d`` text then checks the calendar.  This is faster than a pattern-based
``try_to_date`` or building the date from integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import ColumnOrName, _col, trim_spaces

# 4-digit year, 1-2 digit month and day, joined by '-'.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# Exactly 8 digits, yyyyMMdd.
COMPACT_DATE_TEXT = r"^[0-9]{8}\z"
# Strict ISO shape used by the profiling queries: yyyy-MM-dd, no padding.
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(c: ColumnOrName, *, strict: bool = False) -> Column:
    """Trimmed ``yyyy-M-d`` text naming a real date, else NULL.

    With ``strict``, text that does not parse raises instead (under
    ``spark.sql.ansi.enabled``), and NULL stays NULL.
    """
    t = trim_spaces(c)
    if strict:
        return F.to_date(t, "yyyy-M-d")
    return F.when(t.rlike(ISO_DATE_TEXT), t.try_cast("date"))


def parse_compact_date(c: ColumnOrName, *, strict: bool = False) -> Column:
    """Untrimmed ``yyyyMMdd`` text of exactly 8 digits naming a real date, else NULL.

    With ``strict``, text of any other length is still NULL, but 8-character
    text that is no real date raises (under ``spark.sql.ansi.enabled``).
    """
    col = _col(c)
    if strict:
        return F.when(F.length(col) == 8, F.to_date(col, "yyyyMMdd"))
    iso = F.concat_ws("-", F.substring(col, 1, 4), F.substring(col, 5, 2), F.substring(col, 7, 2))
    return F.when(col.rlike(COMPACT_DATE_TEXT), iso.try_cast("date"))
