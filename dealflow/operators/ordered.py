"""Carrying values along ordered rows without giving one task all rows of a key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US


def carry_last(rows: DataFrame, key: str, order: list[str], bucket: Column, values: dict[str, Column],
               include_own: bool = True) -> DataFrame:
    """Add, under each name of ``values``, the last non-null value of the key's rows up to each row.

    ``include_own=False`` looks only at the rows before. Null stands for "none so far". ``order``
    must order the rows of a key, and ``bucket`` must not fall along it.

    Windows run within ``(key, bucket)``; a summary of one row for each bucket carries the last
    values into the later buckets, so a key that holds a large share of the rows is spread over
    its buckets. Neither ``key`` nor ``bucket`` may be null.
    """
    last_row = Window.currentRow if include_own else -1
    inside = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, last_row)
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    df = rows.withColumns({"_bucket": bucket, **{f"_value_{name}": value for name, value in values.items()}})
    summary = df.groupBy(key, "_bucket").agg(*[
        F.max_by(f"_value_{name}", F.when(F.col(f"_value_{name}").isNotNull(), F.struct(*order))).alias(f"_last_{name}")
        for name in values])
    carried = summary.select(key, "_bucket", *[
        F.last(f"_last_{name}", ignorenulls=True).over(earlier).alias(f"_before_{name}") for name in values])
    found = df.withColumns({f"_in_{name}": F.last(f"_value_{name}", ignorenulls=True).over(inside) for name in values})
    return found.join(carried, [key, "_bucket"]).select(
        *[F.col(f"`{c}`") for c in rows.columns if c not in values],
        *[F.coalesce(f"_in_{name}", f"_before_{name}").alias(name) for name in values])
