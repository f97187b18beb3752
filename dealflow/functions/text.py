"""Text normalisation helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as browsers' String.prototype.trim and \s see it, Unicode spaces included.
_WS = r"[\p{IsWhite_Space}\uFEFF]"


def collapse_ws(c: Column) -> Column:
    """Replace every run of white space (Unicode included) by one space and trim both ends."""
    return F.regexp_replace(F.regexp_replace(c, f"{_WS}+", " "), r"^ | $", "")


def js_trim(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(c, f"^{_WS}+|{_WS}+$", "")


def empty_to_null(c: Column) -> Column:
    """Null for null or the empty string; other values unchanged."""
    return F.when(c == "", F.lit(None)).otherwise(c)


def first_non_empty(*cols: Column) -> Column:
    """The first value that is neither null nor empty, else null."""
    return F.coalesce(*[empty_to_null(c) for c in cols])
