"""Each query with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from boardwalk import queries as Q
from boardwalk.operators.sql import reference_sql

from .helpers import duckdb_rows, rows_key, spark_rows

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, folder):
    table_dir = f"{data_dir}/{folder}"
    s_cols, s_rows = spark_rows(getattr(Q, name)(spark, table_dir))
    d_cols, d_rows = duckdb_rows(table_dir, SQL[name])
    assert s_cols == d_cols
    assert rows_key(s_rows) == rows_key(d_rows)
