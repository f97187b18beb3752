"""Reading the tables and the dashboard's filtered scans."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.timeparts import ts_lit
from dealflow.sources.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet dataset per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a known table with its declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def if_written(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None if its path does not exist yet; any other error is raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


# A filter is a tuple: (op, column, value) with op one of eq, neq, gt, gte, lt, lte, is (value None,
# True or False), in (a list), or ("or", [filters]) / ("and", [filters]).
Filter = tuple


def _literal(value: Any) -> Column:
    if isinstance(value, datetime):
        return ts_lit(value)
    return F.lit(value)


def filter_column(flt: Filter) -> Column:
    """Compile one filter tuple to a Column predicate."""
    op = flt[0]
    if op in ("or", "and"):
        parts = [filter_column(f) for f in flt[1]]
        return reduce((lambda a, b: a | b) if op == "or" else (lambda a, b: a & b), parts)
    col, value = F.col(flt[1]), flt[2]
    if op == "is":
        if value is None:
            return col.isNull()
        return col == F.lit(bool(value))
    if op == "in":
        return col.isin([_literal(v) for v in value])
    ops = {"eq": col.__eq__, "neq": col.__ne__, "gt": col.__gt__, "gte": col.__ge__,
           "lt": col.__lt__, "lte": col.__le__}
    if op not in ops:
        raise ValueError(f"unknown filter operator {op!r}")
    return ops[op](_literal(value))


def table_scan(spark: SparkSession, base_dir: str, name: str, columns: Sequence[str] | None = None,
               where: Sequence[Filter] = ()) -> DataFrame:
    """Read a table with a column list and ANDed filters.

    The filters are plain Column predicates on the scan, so Catalyst pushes them into the Parquet
    reader and prunes the columns that are not selected.
    """
    df = read_table(spark, base_dir, name)
    for flt in where:
        df = df.where(filter_column(flt))
    return df.select(*columns) if columns else df
