"""Discovery, routing, skipping and validation of delivery files (made-up files)."""

import datetime as dt

from pyspark.sql import functions as F

from quayside.functions.columns import checksum
from quayside.schemas import FILE_LOAD_LOG, LANDING_FILES
from quayside.sources import landing

WHEN = dt.datetime(2025, 12, 16, 8, 0)
SALES_HEADER = "sale_id,customer_id,product_id,store_id,sale_date,amount,discount_applied,region,data_source,last_updated\n"
GOOD = SALES_HEADER + "1,1,10,1,2025-01-01,10.00,0.10,Asia,web,2025-01-02 00:00:00\n"


def files(spark, named):
    return spark.createDataFrame([(p, WHEN, len(t.encode()), t) for p, t in named.items()], LANDING_FILES)


def test_discovery_and_routing(spark):
    listing = files(spark, {
        "landing/SALES_q1.csv": GOOD, "landing/new_customers.csv": GOOD, "landing/customers_sales.csv": GOOD,
        "landing/products.csv": GOOD, "landing/sales.CSV": GOOD, "landing/sales.txt": GOOD,
        "landing/sub/sales.csv": GOOD, "landing/sales.csv.bak": GOOD,
    })
    routed = {r.file_name: r.target for r in landing.route(landing.discover(listing)).collect()}
    assert routed == {
        "SALES_q1.csv": "raw_sales", "new_customers.csv": "raw_customers",
        "customers_sales.csv": "raw_sales", "products.csv": None,
    }


def test_skip_needs_same_name_and_content(spark):
    listing = files(spark, {"landing/a_sales.csv": GOOD, "landing/b_sales.csv": GOOD + "2,1,10,1,2025-01-01,1.00,0.10,Asia,web,\n"})
    digest = spark.range(1).select(checksum(F.lit(GOOD))).first()[0]
    log = spark.createDataFrame(
        [("a_sales.csv", digest, WHEN), ("b_sales.csv", digest, WHEN), ("a_sales.csv", None, WHEN)], FILE_LOAD_LOG
    )
    left = [r.file_name for r in landing.skip_loaded(landing.route(landing.discover(listing)), log).collect()]
    assert left == ["b_sales.csv"]


def test_validation_counts_bad_lines(spark):
    bad = SALES_HEADER + "\n".join([
        "1,1,10,1,2025-01-01,10.00,0.10,Asia,web,2025-01-02 00:00:00",
        "2,1,10,1,2025-01-01,10.00,0.10,Asia, East,web,2025-01-02 00:00:00",
        "3,1,10,1,2025-01-01,ten,0.10,Asia,web,2025-01-02 00:00:00",
        "4,1,10,1,2025-01-01,10.00,1000.00,Asia,web,2025-01-02 00:00:00",
        "5,1,10,1,2025-13-01,10.00,0.10,Asia,web,2025-01-02 00:00:00",
        '6,1,10,1,2025-01-01,10.00,0.10,"Asia",web,2025-01-02 00:00:00.123456',
    ]) + "\n"
    listing = files(spark, {"landing/bad_sales.csv": bad, "landing/empty_sales.csv": SALES_HEADER})
    routed = landing.with_checksum(landing.route(landing.discover(listing)))
    got = {r.file_name: (r.data_lines, r.bad_lines, r.accepted) for r in landing.validate(routed).collect()}
    assert got == {"bad_sales.csv": (6, 4, False), "empty_sales.csv": (0, 0, True)}


def test_parsed_values_keep_text(spark):
    text = SALES_HEADER + '7,NULL,10,1,2025-01-01,1.005,0.10,"Asia" ,web,2025-01-02 00:00:00\n'
    routed = landing.route(landing.discover(files(spark, {"landing/q_sales.csv": text})))
    row = landing.parse_lines(routed, "raw_sales").first()
    assert row.customer_id is None and str(row.amount) == "1.01" and row.region == '"Asia" ' and row.line_ok
