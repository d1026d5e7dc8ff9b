"""Hand-written deliveries through load, clean, merge, mart, as-of and row policy.

The files, names and values below are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest

from conftest import data_dir
from quayside.operators import access
from quayside.plans.pipeline import MART_TABLE, Warehouse
from quayside.schemas import CUSTOMERS, LANDING_FILES, ROLE_REGION_MAP, SALES
from quayside.session import fresh_workspace

SALES_HEADER = "sale_id,customer_id,product_id,store_id,sale_date,amount,discount_applied,region,data_source,last_updated\n"
CUSTOMERS_HEADER = "customer_id,first_name,last_name,email,registration_date,country,last_updated\n"

SALES_1 = SALES_HEADER + """1,1,10,1,2025-01-01,10.00,0.10,Asia,web,2025-01-02 00:00:00
2,1,10,1,2025-01-01,-5.00,0.20,Europe,web,2025-01-02 00:00:00
3,1,10,1,2025-01-01,30.00,0,Asia,web,2025-01-02 00:00:00
4,1,10,1,2025-01-01,40.00,NULL,Asia,web,2025-01-02 00:00:00
5,2,10,1,2025-01-01,50.00,0.10,North America,web,2025-01-02 00:00:00
6,2,10,1,2025-01-01,60.00,0.10,Europe,web,
7,99,10,1,2025-01-01,70.00,0.10,Asia,web,2025-01-02 00:00:00
8,2,10,1,2025-01-01,80.00,0.10,Asia,web,2025-01-02 00:00:00
9,1,10,1,2025-01-01,90.00,0.10,,web,2025-01-02 00:00:00
10,3,10,1,2025-01-01,100.00,0.10,asia,web,2025-01-02 00:00:00
,1,10,1,2025-01-01,1.00,0.10,Asia,web,2025-01-02 00:00:00
11,,10,1,2025-01-01,1.00,0.10,Asia,web,2025-01-02 00:00:00
12,1,10,1,NULL,1.00,0.10,Asia,web,2025-01-02 00:00:00
"""
CUSTOMERS_1 = CUSTOMERS_HEADER + """1,ada,stone,a@example.com,2024-01-01,Chile,2025-01-02 00:00:00
2,bo,reed,b@example.com,2024-01-01,Kenya,2025-01-02 00:00:00
3,cy,moss,,2024-01-01,Japan,2025-01-02 00:00:00
"""
SALES_2 = SALES_HEADER + """1,1,10,1,2025-01-01,11.00,0.15,Asia,web,2025-01-03 00:00:00
2,1,9,1,2025-01-01,22.00,0.20,Europe,web,2025-01-02 00:00:00
5,2,10,1,2025-01-01,55.00,0,North America,web,2025-01-03 00:00:00
6,2,10,1,2025-01-01,66.00,0.10,Europe,web,2025-01-03 00:00:00
8,99,10,1,2025-01-01,88.00,0.10,Asia,web,2025-01-03 00:00:00
9,1,10,1,2025-01-01,99.00,0.10,,web,2025-01-01 00:00:00
13,2,10,1,2025-01-01,130.00,0.30,Europe,web,2025-01-03 00:00:00
"""
CUSTOMERS_2 = CUSTOMERS_HEADER + """1,ada,stone,a@example.com,2024-01-01,Peru,2025-01-03 00:00:00
2,bo,lake,,2024-01-01,Kenya,2025-01-03 00:00:00
3,cy,moss,c@example.com,2024-01-01,Japan,2025-01-03 00:00:00
"""

T1 = dt.datetime(2025, 1, 6, 2, 0)
T2 = dt.datetime(2025, 1, 13, 2, 0)
ROLES = [("ASIA", "Asia"), ("NORTH AMERICA", "North America"), ("EUROPE", "Europe")]


def listing(spark, files, when):
    rows = [(f"landing/{name}", when, len(text.encode()), text) for name, text in files.items()]
    return spark.createDataFrame(rows, LANDING_FILES)


@pytest.fixture(scope="module")
def wh(spark):
    w = Warehouse(spark, fresh_workspace(spark, "edge"))
    first = w.ingest(listing(spark, {"sales_1.csv": SALES_1, "customers_1.csv": CUSTOMERS_1}, T1), T1)
    assert {r.status for r in first.collect()} == {"loaded"}
    w.run(T1)
    w.ingest(listing(spark, {"sales_2.csv": SALES_2, "customers_2.csv": CUSTOMERS_2}, T2), T2)
    w.run(T2)
    return w


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_sales_clean(wh):
    s = by_key(wh.clean_table(SALES), "sale_id")
    assert set(s) == {1, 2, 5, 6, 7, 8, 9, 10, 13}
    amounts = {k: s[k].amount for k in s}
    assert amounts == {
        1: Decimal("11.00"), 2: Decimal("0.00"), 5: Decimal("50.00"), 6: Decimal("60.00"), 7: Decimal("70.00"),
        8: Decimal("88.00"), 9: Decimal("90.00"), 10: Decimal("100.00"), 13: Decimal("130.00"),
    }
    assert s[8].customer_id == 99 and s[6].last_updated is None


def test_customers_clean(wh):
    c = by_key(wh.clean_table(CUSTOMERS), "customer_id")
    assert c[1].country == "Peru" and c[2].last_name == "reed" and c[3].email == "c@example.com"


def test_mart_keeps_stale_rows(wh):
    m = by_key(wh.mart(), "sale_id")
    assert {k: m[k].customer_id for k in m} == {1: 1, 2: 1, 5: 2, 6: 2, 8: 2, 9: 1, 10: 3, 13: 2}
    assert m[2].country == "Peru" and m[9].country == "Peru"


def test_as_of_between_batches(wh):
    between = T1 + dt.timedelta(days=3)
    mart = wh.as_of(MART_TABLE, between, now=T2)
    assert sorted(r.sale_id for r in mart.collect()) == [1, 2, 5, 6, 8, 9]


def test_row_policy(spark, wh):
    role_map = spark.createDataFrame(ROLES + [("EUROPE", "Europe")], ROLE_REGION_MAP)
    mart = wh.mart()
    seen = {
        role: sorted(r.sale_id for r in access.row_policy(mart, role_map, role).collect())
        for role in ("ACCOUNTADMIN", "ASIA", "EUROPE", "NORTH AMERICA", "ANALYST")
    }
    assert seen == {
        "ACCOUNTADMIN": [1, 2, 5, 6, 8, 9, 10, 13],
        "ASIA": [1, 8],
        "EUROPE": [2, 6, 13],
        "NORTH AMERICA": [5],
        "ANALYST": [],
    }


def test_secure_view_follows_role(spark, wh):
    role_map = spark.createDataFrame(ROLES, ROLE_REGION_MAP)
    view = access.create_secure_view(spark, wh.mart().checkpoint(), role_map, name="edge_secure_mart")
    access.set_reader_role(spark, "ASIA")
    asia = sorted(r.sale_id for r in spark.table(view).collect())
    access.set_reader_role(spark, "EUROPE")
    europe = sorted(r.sale_id for r in spark.table(view).collect())
    assert asia == [1, 8] and europe == [2, 6, 13]


def test_second_load_of_same_files_loads_nothing(spark, wh):
    again = wh.ingest(listing(spark, {"sales_2.csv": SALES_2, "customers_2.csv": CUSTOMERS_2}, T2), T2 + dt.timedelta(hours=1))
    assert {r.status for r in again.collect()} == {"already_loaded"}


def test_clone_fails_without_writing_when_a_name_exists(spark):
    from quayside.plans import jobs

    folder, taken = fresh_workspace(spark, "clones"), "SALES_CLEAN_CLONE_20251215_033000"
    spark.range(3).write.parquet(f"{folder}/{taken}")
    with pytest.raises(FileExistsError):
        jobs.clone_clean_tables(spark, data_dir("sf0.001"), folder)
    assert spark.read.parquet(f"{folder}/{taken}").count() == 3
    assert not jobs._table_exists(spark, f"{folder}/CUSTOMERS_CLEAN_CLONE_20251215_033000")
