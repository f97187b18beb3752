"""Display formatting of counts for Brazilian Portuguese pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def grouped_int(n: Column) -> Column:
    """Truncate a number and group thousands with dots (1.234); negative or missing give 0."""
    v = F.when(n.isNull() | (n < 0), F.lit(0)).otherwise(F.floor(n.cast("double")))
    return F.translate(F.format_number(v.cast("double"), 0), ",", ".")
