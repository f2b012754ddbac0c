"""Text helpers shared by scoring and text metrics (all JVM-side expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters; combining marks and digits split words.
WORD_PATTERN = r"\p{L}+"
# A mention is a run of non-blank characters that starts with "@" after a blank or the start.
MENTION_PATTERN = r"(?U)(?<!\S)@(\S*)"


def words(text: Column) -> Column:
    """Distinct lower-cased words of ``text`` (null text gives null)."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0))


def code_points(text: Column) -> Column:
    """Number of Unicode code points (Spark's ``length`` counts code points)."""
    return F.length(text)


def mentions(text: Column) -> Column:
    """Handles mentioned in ``text``, one element per mention (repeats kept)."""
    return F.regexp_extract_all(text, F.lit(MENTION_PATTERN), 1)


def strip_blanks(text: Column) -> Column:
    """``text`` with all white space removed (used to match mention handles)."""
    return F.regexp_replace(text, r"(?U)\s+", "")


def is_blank(text: Column) -> Column:
    """True when ``text`` is empty once surrounding white space is trimmed."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "") == F.lit("")
