"""Text cleaning: trimming, code expansion and synonym normalisation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Strip leading and trailing U+0020 spaces only.

    Tabs, carriage returns and no-break spaces are kept, as the warehouse's
    trimming rule demands.
    """
    return F.trim(_col(c), F.lit(" "))


def blank_to_null(c: ColumnOrName) -> Column:
    """Trimmed text, or NULL when the text is empty or only spaces."""
    return F.nullif(trim_spaces(c), F.lit(""))


def decode(
    c: ColumnOrName,
    mapping: Mapping[str, str],
    *,
    fold_case: bool = True,
    fallback: str = "raw",
) -> Column:
    """Expand short codes to labels.

    The code is looked up after trimming (and upper-casing when
    ``fold_case``).  ``fallback`` says what an unknown value becomes:
    ``"raw"`` keeps the untouched input, ``"trimmed"`` keeps the trimmed
    input.  NULL always stays NULL.
    """
    col = _col(c)
    key = trim_spaces(col)
    if fold_case:
        key = F.upper(key)
    if fallback == "raw":
        other = col
    elif fallback == "trimmed":
        other = trim_spaces(col)
    else:
        raise ValueError(f"unknown fallback {fallback!r}")
    expr = None
    for code, label in mapping.items():
        cond = key == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return other if expr is None else expr.otherwise(other)


def normalize_synonyms(c: ColumnOrName, synonyms: Mapping[str, list[str]]) -> Column:
    """Map many spellings to one label, ignoring case and outer spaces.

    ``synonyms`` maps each label to the upper-case spellings that mean it.
    Blank text becomes NULL; anything unknown becomes its trimmed self.
    """
    key = F.upper(trim_spaces(_col(c)))
    expr = None
    for label, spellings in synonyms.items():
        cond = key.isin(*spellings)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    rest = blank_to_null(c)
    return rest if expr is None else expr.otherwise(rest)
