"""Erased customers leave every readable state and every file; other rows stay."""

import datetime as dt
from decimal import Decimal

from conftest import assert_same_rows, data_dir, rows_of
from pyspark.sql import functions as F

from quayside.plans import jobs, upkeep
from quayside.plans.pipeline import MART_TABLE, Warehouse
from quayside.schemas import CUSTOMERS, RAW_CUSTOMERS, RAW_SALES
from quayside.session import fresh_workspace

RUNS = [dt.datetime(2025, 1, day) for day in (6, 13, 20)]


def warehouse(spark):
    """Two customers; sale 1 moves from 1 to 2, sale 2 from 2 to 1, sale 3 stays with 2."""
    wh = Warehouse(spark, fresh_workspace(spark, "erasure"))
    day = dt.date(2025, 1, 1)
    people = [(i, "Ann", "Lee", "a@example.invalid", day, "DE", dt.datetime(2025, 1, 1), "c", RUNS[0]) for i in (1, 2)]
    buyers = [(1, 1, 0), (2, 2, 0), (3, 2, 0), (1, 2, 1), (2, 1, 1)]
    ten = Decimal("0.10")
    sales = [(s, c, 1, 1, day, ten, ten, "Asia", "web", dt.datetime(2025, 1, 2 + r), "s", RUNS[r]) for s, c, r in buyers]
    for table, rows, schema in ((CUSTOMERS.raw_table, people, RAW_CUSTOMERS), ("raw_sales", sales, RAW_SALES)):
        wh.store.write_commits(table, spark.createDataFrame(rows, schema), "load_time", "append", RUNS[:2])
    wh.rebuild()
    return wh


def buyers(wh, run):
    return {r.sale_id: r.customer_id for r in wh.mart(run).collect()}


def test_no_state_and_no_file_keeps_an_erased_row(spark):
    wh = warehouse(spark)
    assert [buyers(wh, t) for t in RUNS[:2]] == [{1: 1, 2: 2, 3: 2}, {1: 2, 2: 1, 3: 2}]
    got = {(r.table_name, r.run_time): (r.rows_erased, r.rows_left) for r in upkeep.erase_customers(wh, [1]).collect()}
    tables = {CUSTOMERS.raw_table: (1, 1), CUSTOMERS.clean_table: (1, 1), MART_TABLE: (1, 2)}
    assert got == {(table, t): n for table, n in tables.items() for t in RUNS[:2]}
    # Sale 2 belonged to customer 2 before; that row does not return in the second run.
    assert [buyers(wh, t) for t in RUNS[:2]] == [{2: 2, 3: 2}, {1: 2, 3: 2}]
    for table in tables:
        assert spark.read.parquet(f"{wh.root}/{table}").where("customer_id = 1").count() == 0
        assert wh.store.retired(table) == []
    # Read by another process, the record says the same.
    assert buyers(Warehouse(spark, wh.root), RUNS[1]) == {1: 2, 3: 2}
    again = upkeep.erase_customers(wh, [1])
    assert {(r.rows_erased, r.rows_left) for r in again.collect()} == {(0, 1), (0, 2)}


def test_rows_add_up_to_the_earlier_states(spark):
    d = data_dir("sf0.001")
    found = jobs.erase_customers(spark, d).checkpoint()
    assert found.where("rows_erased > 0").count() > 0
    before = jobs._rebuilt(spark, d, "before")
    run = before.runs()[-1]
    ids = F.coalesce(F.col("customer_id").isin(jobs.ERASED_CUSTOMERS), F.lit(False))
    want = []
    for table, rows in ((CUSTOMERS.raw_table, before.raw(CUSTOMERS)), (CUSTOMERS.clean_table, before.clean_table(CUSTOMERS)), (MART_TABLE, before.mart())):
        want.append((table, run, *rows.agg(F.count_if(ids), F.count_if(~ids)).first()))
    assert_same_rows(rows_of(found.where(F.col("run_time") == run)), want)
    assert found.count() == 3 * len(before.runs())
