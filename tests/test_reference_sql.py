"""Each query with reference SQL gives the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import pytest

from dealflow.plans import jobs
from dealflow.plans.oracle import ORACLE_SQL
from tests.compare import canonical_rows, duckdb_rows, spark_rows


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, data_dir, name, scale):
    base = f"{data_dir}/{scale}"
    s_cols, s_rows = spark_rows(getattr(jobs, name)(spark, base))
    d_cols, d_rows = duckdb_rows(ORACLE_SQL[name], base)
    assert s_cols == d_cols
    assert canonical_rows(s_rows) == canonical_rows(d_rows)
