"""Jobs compared with their plain-SQL statements, run by DuckDB on the same tables."""

import duckdb
import pytest

from conftest import assert_same_rows, data_dir, rows_of
from quayside.operators.constraints import ConstraintViolation
from quayside.plans import jobs
from quayside.plans.sql import oracle_queries

TABLES = ("raw_sales", "raw_customers", "landing_files", "file_load_log", "role_region_map")


def duck(scale: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(scale)}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_sql(spark, scale, name):
    con = duck(scale)
    result = con.execute(oracle_queries()[name])
    cols = [d[0] for d in result.description]
    expected = result.fetchall()
    if name == "merge_sales" and _writes_nulls(cols, expected, ("product_id", "store_id", "amount")):
        with pytest.raises(ConstraintViolation):
            getattr(jobs, name)(spark, data_dir(scale))
        return
    actual = rows_of(getattr(jobs, name)(spark, data_dir(scale)))
    assert_same_rows(actual, expected)


def _writes_nulls(cols, rows, not_null):
    """True when an inserted or updated row holds a null in a NOT NULL column."""
    action = cols.index("action")
    idx = [cols.index(c) for c in not_null]
    return any(r[action] != "keep" and any(r[i] is None for i in idx) for r in rows)
