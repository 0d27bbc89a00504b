"""Text helpers for search predicates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitae.functions._col import as_col

# Leading or trailing Unicode white space (spaces, tabs, line breaks, no-break spaces).
EDGE_WHITE_SPACE = r"(?U)^\s+|\s+\z"

# A word is a maximal run of Unicode letters or digits.
WORD_REGEX = r"[\p{L}\p{Nd}]+"


def strip_unicode(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(as_col(c), EDGE_WHITE_SPACE, "")


def words(c) -> Column:
    """Lower-cased words of a text as an array; null for null text."""
    return F.regexp_extract_all(F.lower(as_col(c)), F.lit(WORD_REGEX), 0)
