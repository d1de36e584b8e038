"""Name matching as users type it.

Lookups by name are exact (case, white space and code points all count).
Filters are substring patterns in SQL ``LIKE`` style where only the ASCII
letters A-Z fold to a-z, ``%`` matches any run and ``_`` any one character,
and there is no escape character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
# A control character that typed patterns do not contain serves as the LIKE
# escape, so a backslash in a pattern is an ordinary character.
_ESCAPE = "\u0001"


def ascii_lower(col: Column) -> Column:
    return F.translate(col, _UPPER, _LOWER)


def contains_pattern(col: Column, pattern: str | Column | None) -> Column:
    """True when ``col`` contains ``pattern``; an empty or NULL pattern matches all.

    A NULL name never matches a non-empty pattern.
    """
    if pattern is None or (isinstance(pattern, str) and pattern == ""):
        return F.lit(True)
    pat = F.lit(pattern) if isinstance(pattern, str) else pattern
    folded = F.concat(F.lit("%"), ascii_lower(pat), F.lit("%"))
    matched = F.like(ascii_lower(col), folded, F.lit(_ESCAPE))
    empty = pat.isNull() | (pat == "")
    return F.when(empty, F.lit(True)).otherwise(F.coalesce(matched, F.lit(False)))
