"""Figures per load, customers at the time of sale and role copies, against plain models."""

from collections import defaultdict
from decimal import Decimal

import pytest

from conftest import assert_same_rows, data_dir, rows_of
from quayside.plans import jobs, upkeep
from quayside.schemas import ADMIN_ROLE, CUSTOMERS, MART_COLUMNS, SALES
from test_jobs_by_hand import SMALL, model, rank, raw, valid, winners


@pytest.fixture
def job(spark):
    return lambda name: getattr(jobs, name)(spark, data_dir(SMALL))


@pytest.mark.parametrize("scale", [SMALL, "odd"])
def test_profile(spark, scale):
    want = []
    for e in (SALES, CUSTOMERS):
        loads, seen = defaultdict(list), defaultdict(set)
        for r in spark.read.parquet(f"{data_dir(scale)}/{e.raw_table}.parquet").collect():
            loads[r.load_time].append(r)
        for time in sorted(loads):
            for c in e.columns:
                values = {r[c] for r in loads[time]} - {None}
                nulls = sum(r[c] is None for r in loads[time])
                want.append((e.raw_table, time, c, len(loads[time]), nulls, len(values), len(values - seen[c])))
                seen[c] |= values
    assert_same_rows(rows_of(jobs.delivery_profile(spark, data_dir(scale))), want)


def test_revenue(model, job):
    want, before, held_before = [], defaultdict(Decimal), set()
    for time in sorted(model.past):
        sales = model.past[time][0]["sales_clean"]
        after, new = defaultdict(Decimal), defaultdict(Decimal)
        for r in sales.values():
            after[r["sale_date"].replace(day=1)] += r["amount"]
        for t, key, action, *_ in model.logs["sales_clean"]:
            if t == time and action == "insert":
                new[sales[key]["sale_date"].replace(day=1)] += sales[key]["amount"]
        for month in held_before | {*after}:
            added = new.get(month, 0)
            want.append((time, month, after.get(month, 0), added, after.get(month, 0) - added - before.get(month, 0)))
        before, held_before = after, {*after}
    assert any(r[4] for r in want)
    assert_same_rows([tuple(map(str, r)) for r in job("revenue_restatements").collect()], [(str(t), str(m), *(str(Decimal(v).quantize(Decimal("0.01"))) for v in r)) for t, m, *r in want])


def test_customer_at_sale(raw, job):
    versions = defaultdict(list)
    for r in raw["raw_customers"]:
        if valid(r, CUSTOMERS) and r["last_updated"]:
            versions[r["customer_id"]].append(r)
    want = []
    for s in winners(raw["raw_sales"], SALES).values():
        known = [r for r in versions[s["customer_id"]] if r["last_updated"].date() <= s["sale_date"]]
        c = min(known, key=lambda r: rank(r, CUSTOMERS), default=defaultdict(lambda: None))
        row = {**s, **{k: c[k] for k in ("first_name", "last_name", "country")}}
        want.append((*(row[k] for k in MART_COLUMNS), s["sale_date"], c["last_updated"]))
    assert {r[-1] is None for r in want} == {True, False}
    assert_same_rows(rows_of(job("mart_with_customer_at_sale")), want)


def test_role_copies(spark, model, job):
    pairs = {tuple(r) for r in spark.read.parquet(f"{data_dir(SMALL)}/role_region_map.parquet").collect()}
    roles = {ADMIN_ROLE, *(r for r, _ in pairs if r is not None)}
    region = MART_COLUMNS.index("region")
    sees = lambda role, row: row is not None and (role == ADMIN_ROLE or row[region] is not None and (role, row[region]) in pairs)
    want, before = [], {}
    for time in sorted(model.past):
        mart = model.past[time][1]
        for key, row in mart.items():
            old = before.get(key)
            for role in roles if row != old else ():
                had, has = sees(role, old), sees(role, row)
                if had or has:
                    change = "update" if had and has else "insert" if has else "delete"
                    want.append((role, time, key, change, *(row[1:] if has else [None] * 7)))
        before = mart
    changes = job("sync_role_extracts")
    assert_same_rows(rows_of(changes), want)
    for role in roles:
        assert_same_rows(rows_of(upkeep.role_extract(changes, role)), [r for r in before.values() if sees(role, r)])
