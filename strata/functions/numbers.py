"""Integer parsing that yields NULL instead of failing on bad text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import ColumnOrName, _col, trim_spaces

# Optional minus sign and ASCII digits.
INTEGER_TEXT = r"^-?[0-9]+\z"
# Optional sign of either kind and ASCII digits.
SIGNED_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def parse_int(c: ColumnOrName, *, trim: bool = True, strict: bool = False) -> Column:
    """Integer text (optional '-', digits, within 32 bits) to ``int``, else NULL.

    With ``strict``, text that is not an integer raises instead (under
    ``spark.sql.ansi.enabled``).
    """
    t = trim_spaces(c) if trim else _col(c)
    if strict:
        return t.cast("int")
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def extract_int(c: ColumnOrName, prefix_regex: str, *, strict: bool = False) -> Column:
    """Strip a leading prefix pattern and read the rest as a signed 32-bit integer.

    ``prefix_regex`` must be anchored with ``^``.  Only the first match is
    removed.  Text left over that is not an integer, or is empty, gives NULL;
    with ``strict`` it raises instead (under ``spark.sql.ansi.enabled``).
    """
    rest = F.regexp_replace(_col(c), prefix_regex, "")
    if strict:
        return rest.cast("int")
    return F.when(rest.rlike(SIGNED_INTEGER_TEXT), rest.try_cast("int"))
