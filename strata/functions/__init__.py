"""Column expressions used by the warehouse models.

Every function takes and returns :class:`pyspark.sql.Column` objects built
from Spark's built-in functions, so they stay inside whole-stage codegen.
"""

from strata.functions.text import (
    blank_to_null,
    decode,
    normalize_synonyms,
    trim_spaces,
)
from strata.functions.dates import parse_compact_date, parse_iso_date
from strata.functions.numbers import extract_int, parse_int
from strata.functions.measures import impute_factor, impute_total, repair_measures, repair_sign
from strata.functions.reconcile import reconcile

__all__ = [
    "blank_to_null",
    "decode",
    "extract_int",
    "impute_factor",
    "impute_total",
    "normalize_synonyms",
    "parse_compact_date",
    "parse_int",
    "parse_iso_date",
    "reconcile",
    "repair_measures",
    "repair_sign",
    "trim_spaces",
]
