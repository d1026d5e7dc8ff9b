"""Rules that keep history whole; all rows below are made up for the tests."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from conftest import data_dir
from quayside.functions.columns import initcap_words
from quayside.operators import access
from quayside.operators.clean import clean_sales
from quayside.plans import jobs
from quayside.plans.pipeline import MART_TABLE, HistoryUnavailable, Warehouse
from quayside.plans.replay import Replay
from quayside.schemas import CUSTOMERS, ROLE_REGION_MAP, SALES
from quayside.session import fresh_workspace
from quayside.sources import landing

MONDAYS = [dt.datetime(2025, 3, 3, 2) + dt.timedelta(weeks=k) for k in range(4)]


def sale(key, updated, amount="5.00", load=MONDAYS[0], **other):
    row = dict(sale_id=key, customer_id=1, product_id=7, store_id=1, sale_date=dt.date(2025, 1, 1), amount=Decimal(amount), discount_applied=Decimal("0.10"), region="Asia", data_source="web", last_updated=updated, file_name="f", load_time=load)
    return tuple((row | other)[c] for c in SALES.raw_schema.fieldNames())


def raw(spark, *sales):
    customer = (1, "ada", "stone", "a@example.com", dt.date(2024, 1, 1), "Chile", MONDAYS[0], "f", MONDAYS[0])
    return spark.createDataFrame(list(sales), SALES.raw_schema), spark.createDataFrame([customer], CUSTOMERS.raw_schema)


def test_missing_commit_fails_the_read(spark):
    wh = Warehouse(spark, fresh_workspace(spark, "lost")).adopt(*raw(spark, sale(1, MONDAYS[0])))
    wh.run(MONDAYS[0])
    folder = f"{wh.root}/{SALES.clean_table}".removeprefix("file:")
    os.rename(folder, f"{folder}-elsewhere")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        wh.clean_table(SALES).collect()
    os.rename(f"{wh.root}/_commits".removeprefix("file:"), f"{wh.root}/_elsewhere".removeprefix("file:"))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        Warehouse(spark, wh.root).clean_table(SALES)


def test_merge_with_an_earlier_or_equal_time_keeps_its_update(spark):
    root = fresh_workspace(spark, "order")
    Warehouse(spark, root).adopt(*raw(spark, sale(1, MONDAYS[0]))).run(MONDAYS[2])
    for amount, when, version in (("6.00", MONDAYS[1], MONDAYS[1]), ("7.00", MONDAYS[2], MONDAYS[2])):
        wh = Warehouse(spark, root).adopt(*raw(spark, sale(1, version, amount)))
        assert wh.merge_entity(SALES, when)["update"] == 1
        assert [r.amount for r in wh.clean_table(SALES).collect()] == [Decimal(amount)]


def test_newest_version_in_a_zone_with_summer_time(spark):
    versions = [dt.datetime(2025, 3, 9, 2, 30), dt.datetime(2025, 3, 9, 3, 10)]
    rows = raw(spark, *(sale(1, v) for v in versions))[0]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [r.last_updated for r in clean_sales(rows).collect()] == versions[1:]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_states_before_a_broken_run_stay_readable(spark):
    replay = Replay(*raw(spark, sale(1, MONDAYS[0]), sale(2, MONDAYS[1], load=MONDAYS[1]), sale(3, MONDAYS[2], load=MONDAYS[2], product_id=None)))
    for table in (SALES.clean_table, MART_TABLE):
        assert {r.sale_id for r in replay.as_of(table, MONDAYS[1], MONDAYS[2]).collect()} == {1, 2}
        assert {r.sale_id for r in replay.as_of(table, MONDAYS[0], MONDAYS[1]).collect()} == {1}
    for read in (replay.clean_table(SALES), replay.clean_table(SALES).select("sale_id"), replay.mart()):
        with pytest.raises(Exception, match="NOT NULL"):
            read.count()
    for ts in (MONDAYS[0] - dt.timedelta(seconds=1), MONDAYS[0]):
        with pytest.raises(HistoryUnavailable):
            replay.as_of(SALES.clean_table, ts, MONDAYS[0] if ts < MONDAYS[0] else MONDAYS[3])


def test_reads_without_writes_equal_the_rebuilt_tables(spark):
    d = data_dir("sf0.001")
    wh, replay = jobs._rebuilt(spark, d, "equal"), jobs._replayed(spark, d)
    for a, b in ((wh.mart(), replay.mart()), (wh.clean_table(SALES), replay.clean_table(SALES)), (wh.clean_table(CUSTOMERS), replay.clean_table(CUSTOMERS))):
        assert a.count() == b.count() and a.exceptAll(b).isEmpty()
    assert all(n is not None for *_, n in wh.store._entries())
    log = jobs.mart_change_log(spark, d)
    latest = log.groupBy("sale_id").agg({"commit_time": "max"}).toDF("sale_id", "commit_time")
    assert log.join(latest, ["sale_id", "commit_time"]).select(*replay.mart().columns).exceptAll(replay.mart()).isEmpty()
    assert log.where("action = 'insert'").count() == replay.mart().count()


def test_names_and_roles(spark):
    names = spark.createDataFrame([("ada\tbo",), ("éva　o'neil-SMITH",), (" x  y ",), (None,), ("",)], "n string")
    assert [r[0] for r in names.select(initcap_words(names.n)).collect()] == ["Ada\tBo", "Éva　O'neil-smith", " X  Y ", None, ""]
    mart = spark.createDataFrame([("Asia",), (None,)], "region string")
    roles = spark.createDataFrame([("ASIA", "Asia"), (None, "Asia"), ("NONE", None)], ROLE_REGION_MAP)
    assert {tuple(r) for r in access.visible_counts(mart, roles).collect()} == {("ACCOUNTADMIN", 2), ("ASIA", 1), (None, 0), ("NONE", 0)}


def test_rejected_lines(spark):
    head = ",".join(SALES.columns)
    good = "1,1,1,1,2025-01-01,1.00,0.10,Asia,web,2025-01-02 00:00:00"
    lines = [head, good, good.replace("0.10", "1000.00"), good + ",x", good.replace("1.00", "abc"), good + "\r", good.replace("1,1,1", "99999999999999999999,1,1", 1)]
    files = spark.createDataFrame([("landing/.csv", "\n".join(lines))], "path string, content string")
    found = landing.route(landing.discover(files)).withColumn("target", landing.F.lit("raw_sales"))
    got = {(r.line_number, r.column_name, r.field_value, r.reason) for r in landing.rejected_lines(found).collect()}
    assert got == {
        (3, "discount_applied", "1000.00", "overflow"),
        (4, None, None, "field_count"),
        (5, "amount", "abc", "unparsable"),
        (6, "last_updated", "2025-01-02 00:00:00\r", "unparsable"),
        (7, "sale_id", "99999999999999999999", "overflow"),
    }
