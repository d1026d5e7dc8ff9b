"""Raw rows are shuffled and computed no more often than their results need."""

import datetime as dt
import os

import pytest

from conftest import data_dir, rows_of
from quayside.operators.constraints import ConstraintViolation
from quayside.operators.history import mart_change_log, replay_change_log, stored_versions
from quayside.operators.merge import always, checked_upsert
from quayside.operators.profile import profile_loads
from quayside.plans import jobs
from quayside.schemas import CUSTOMERS, SALES
from quayside.session import fresh_workspace
from quayside.sources.store import Store


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("entity", [SALES, CUSTOMERS])
def test_change_log_shuffles_raw_rows_once(spark, entity):
    raw = jobs.read_table(spark, data_dir("sf0.001"), entity.raw_table)
    assert plan_of(replay_change_log(raw, entity)).count("Exchange") == 1


def test_profile_deals_rows_before_it_holds_their_values(spark):
    raw = jobs.read_table(spark, data_dir("sf0.001"), SALES.raw_table)
    steps = plan_of(profile_loads(raw, SALES)).splitlines()
    expand = next(i for i, step in enumerate(steps) if "Expand" in step or "Generate" in step)
    assert any("Exchange" in step for step in steps[expand:])


def test_written_merge_is_checked_as_stored(spark):
    target, source = spark.sql("select 1 k, 'a' v"), spark.sql("select 2 k, cast(null as string) v")
    path = fresh_workspace(spark, "merged")

    def write(merged):
        merged.write.parquet(path)
        return spark.read.parquet(path)

    with pytest.raises(ConstraintViolation):
        checked_upsert(target, source, "k", always, ("v",), "t", write=write)
    assert sorted(rows_of(spark.read.parquet(path))) == [(1, "a", "keep"), (2, None, "insert")]


def test_mart_log_shuffles_sales_to_customers_and_back(spark):
    logs = [replay_change_log(jobs.read_table(spark, data_dir("sf0.001"), e.raw_table), e) for e in (SALES, CUSTOMERS)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(mart_change_log(*logs))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # Two of the four deal the raw rows.
    assert plan.count("Exchange") == 4


def test_merge_compares_versions_only(spark):
    path = fresh_workspace(spark, "log")
    replay_change_log(jobs.read_table(spark, data_dir("sf0.001"), SALES.raw_table), SALES).write.parquet(path)
    plan = plan_of(stored_versions(spark.read.parquet(path), SALES))
    assert "ReadSchema: struct<commit_time:timestamp_ntz,sale_id:bigint,last_updated:timestamp_ntz>" in plan


def test_rows_dealt_by_key_are_written_where_they_are(spark):
    store, time = Store(spark, fresh_workspace(spark, "dealt")), dt.datetime(2025, 1, 1)
    rows = spark.range(100).selectExpr("id", "timestamp_ntz'2025-01-01' t").repartition(4, "id")
    store.write_commits("numbers", rows, "t", "append", [time], dealt=True)
    stored = store.read("numbers", rows.schema)
    assert stored.count() == 100 and len(stored.inputFiles()) == 4
