"""Upkeep jobs over a small folder of tables; all rows are made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from conftest import assert_same_rows, rows_of
from quayside.plans import jobs
from quayside.plans.pipeline import LOG_TABLE, Warehouse
from quayside.schemas import CUSTOMERS, FILE_LOAD_LOG, LANDING_FILES, ROLE_REGION_MAP, SALES
from quayside.session import fresh_workspace

L1, L2 = dt.datetime(2025, 1, 6, 2), dt.datetime(2025, 1, 13, 2)
OLD, NEW = dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 9)
DAY = dt.date(2025, 1, 1)


def sale(sale_id, customer_id, amount, discount, region, updated, file_name, load_time):
    discount = None if discount is None else Decimal(discount)
    return (sale_id, customer_id, 10, 1, DAY, Decimal(amount), discount, region, "web", updated, file_name, load_time)


RAW_SALES = [
    sale(1, 1, "5.00", "0.10", "asia ", OLD, "a.csv", L1),
    sale(2, 9, "5.00", "0.10", "Asia", OLD, "a.csv", L1),
    sale(4, 1, "7.00", None, "Asia", OLD, "a.csv", L1),
    sale(1, 1, "6.00", "0.20", "euro pe", NEW, jobs.BAD_DELIVERY, L2),
    sale(3, 1, "5.00", "0.10", "Mars", NEW, jobs.BAD_DELIVERY, L2),
    sale(4, 1, "-8.00", "-1.00", None, NEW, "b.csv", L2),
]
RAW_CUSTOMERS = [
    (1, "ada", "stone", "a@example.com", DAY, "Chile", OLD, "c1.csv", L1),
    (9, "bo", "reed", "b@example.com", DAY, None, NEW, "c2.csv", L2),
]
TABLES = {
    "raw_sales": (RAW_SALES, SALES.raw_schema),
    "raw_customers": (RAW_CUSTOMERS, CUSTOMERS.raw_schema),
    "file_load_log": ([("a.csv", None, L1), ("header_only.csv", None, L1)], FILE_LOAD_LOG),
    "role_region_map": ([("ASIA", "Asia"), ("EUROPE", "Europe"), ("OTHER", "EUROPE"), ("ASIA", "Asia"), ("NONE", None)], ROLE_REGION_MAP),
    "landing_snapshots": (
        [
            (f"{run}/{name}", L1, len(text), text)
            for run, name, text in (
                ("20250106_020000", "x.csv", "h\n1\n"),
                ("20250106_020000", "archive/x.csv", "h\n0\n"),
                ("20250106_020000", "y.csv", "h\n"),
                ("20250106_020000", "z.CSV", "h\n"),
                ("20250113_020000", "X.csv", "h\n2\n"),
                ("20250120_020000", "x.csv", "h\n1\n"),
            )
        ],
        LANDING_FILES,
    ),
}


@pytest.fixture(scope="module")
def folder(spark):
    path = fresh_workspace(spark, "upkeep-tables")
    for name, (rows, schema) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def test_merge_run_statistics(spark, folder):
    assert_same_rows(
        rows_of(jobs.merge_run_statistics(spark, folder)),
        [
            (L1, "sales_clean", 2, 0, 0, 2),
            (L1, "customers_clean", 1, 0, 0, 1),
            (L1, "sales_customers_mart", 1, 0, 0, 1),
            (L2, "sales_clean", 1, 1, 1, 3),
            (L2, "customers_clean", 1, 0, 1, 2),
            (L2, "sales_customers_mart", 2, 1, 0, 3),
        ],
    )


def test_back_out_delivery(spark, folder):
    assert_same_rows(
        rows_of(jobs.back_out_delivery(spark, folder)),
        [(1, "changed", 1, "ada", "stone", 10, "Chile", "asia ", Decimal("0.10")), (3, "removed", *[None] * 7)],
    )


def test_backfill_takes_the_newest_full_price_version(spark, folder):
    rows = rows_of(jobs.backfill_full_price_sales(spark, folder))
    assert rows == [(4, 1, 10, 1, DAY, Decimal("0.00"), Decimal("0.00"), None, "web", NEW)]


def test_repair_takes_the_smallest_spelling(spark, folder):
    assert rows_of(jobs.repair_mart_regions(spark, folder)) == [(1, "euro pe", "EUROPE")]


def test_reconcile_load_log(spark, folder):
    assert_same_rows(
        rows_of(jobs.reconcile_load_log(spark, folder)),
        [
            ("a.csv", 1, 1, 3, True),
            ("b.csv", 0, 1, 1, False),
            (jobs.BAD_DELIVERY, 0, 1, 2, False),
            ("c1.csv", 0, 1, 1, False),
            ("c2.csv", 0, 1, 1, False),
            ("header_only.csv", 1, 0, 0, False),
        ],
    )


def test_set_up_empties_all_but_the_log(spark, folder):
    before = {"raw_sales": 6, "raw_customers": 2, "sales_clean": 3, "customers_clean": 2, "sales_customers_mart": 3, "file_load_log": 2, "role_region_map": 5}
    after = {**dict.fromkeys(before, 0), "file_load_log": 2, "role_region_map": 3}
    assert_same_rows(rows_of(jobs.set_up_warehouse(spark, folder)), [(t, before[t], after[t]) for t in before])


def test_set_up_of_a_new_warehouse_and_defaults(spark):
    wh = Warehouse(spark, fresh_workspace(spark, "new"))
    for seeded in (0, 3):
        counts = {r.table_name: (r.rows_before, r.rows_after) for r in wh.set_up(L1).collect()}
        assert counts.pop("role_region_map") == (seeded, 3) and set(counts.values()) == {(0, 0)}
    stamped = wh.insert(LOG_TABLE, spark.createDataFrame([("n.csv",)], "file_name string"), L1).first()
    explicit = wh.insert(LOG_TABLE, spark.createDataFrame([("n.csv", None)], "file_name string, load_time timestamp_ntz"), L1).first()
    assert stamped.load_time is not None and explicit.load_time is None


def test_stage_listing_history(spark, folder):
    rows = [(r.run_time.day, r.file_name, r.replaced_run and r.replaced_run.day, r.replaced_by_run and r.replaced_by_run.day) for r in jobs.stage_listing_history(spark, folder).collect()]
    assert_same_rows(rows, [(6, "x.csv", None, 20), (6, "y.csv", None, None), (13, "X.csv", None, None), (20, "x.csv", 6, None)])
