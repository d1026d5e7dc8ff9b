"""The one-pass rebuild equals running the guarded merges load by load."""

import pytest

from conftest import data_dir
from quayside.operators import history
from quayside.plans import jobs
from quayside.plans.pipeline import MART_TABLE, Warehouse
from quayside.schemas import CUSTOMERS, SALES
from quayside.session import fresh_workspace


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0 and a.count() == b.count()


@pytest.fixture(scope="module")
def both(spark):
    d = data_dir("sf0.001")
    fast = jobs._rebuilt(spark, d, "fast")
    raw_s, raw_c = jobs._raw(spark, d)
    slow = Warehouse(spark, fresh_workspace(spark, "slow")).adopt(raw_s, raw_c)
    times = [r.commit_time for r in history.run_times(raw_s, raw_c).orderBy("commit_time").collect()]
    for t in times:
        slow.run(t)
    return fast, slow, times


def test_clean_tables_match(both):
    fast, slow, _ = both
    assert same(fast.clean_table(SALES), slow.clean_table(SALES))
    assert same(fast.clean_table(CUSTOMERS), slow.clean_table(CUSTOMERS))


def test_change_logs_match(both):
    fast, slow, _ = both
    for table in (SALES.clean_table, CUSTOMERS.clean_table):
        assert same(fast.change_log(table), slow.change_log(table))
    assert same(fast.change_log(MART_TABLE).drop("action"), slow.change_log(MART_TABLE).drop("action"))


def test_mart_history_matches_at_every_run(both):
    fast, slow, times = both
    for t in times[::3] + [times[-1]]:
        assert same(fast.mart(t), slow.mart(t))
        derived = history.mart_as_of(fast.change_log(SALES.clean_table), fast.change_log(CUSTOMERS.clean_table), t)
        assert same(derived, slow.mart(t))


def test_rerun_is_idempotent(both):
    _, slow, times = both
    before = slow.clean_table(SALES)
    counts = slow.merge_entity(SALES, times[-1])
    assert counts["insert"] == 0 and counts["update"] == 0
    assert same(before, slow.clean_table(SALES))
