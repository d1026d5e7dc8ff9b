"""Jobs compared with a plain model that runs every weekly merge row by row."""

import datetime as dt
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from types import SimpleNamespace

import pytest

from conftest import assert_same_rows, data_dir, rows_of
from quayside.plans import jobs
from quayside.schemas import CUSTOMERS, MART_COLUMNS, SALES

SMALL = "sf0.001"
LATE = dt.datetime(1, 1, 1)


def valid(row, entity):
    return all(row[c] is not None for c in entity.required) and all((row[c] or 0) > 0 for c in entity.positive)


def rank(row, entity):
    """Sorts the version that wins first: no time before the newest, then by the other columns."""
    time = row[entity.version]
    return time is not None, -(time or LATE).toordinal(), -((time or LATE) - dt.datetime.combine((time or LATE).date(), dt.time())).total_seconds(), [(row[c] is None, row[c] or 0) for c in entity.tie_break]


def winners(rows, entity):
    best = {}
    for row in rows:
        if valid(row, entity):
            key = row[entity.key]
            if key not in best or rank(row, entity) < rank(best[key], entity):
                best[key] = row
    found = {k: {c: r[c] for c in entity.columns} for k, r in best.items()}
    for r in found.values():
        if entity is SALES and r["amount"] is not None:
            r["amount"] = max(r["amount"], Decimal("0.00"))
    return found


def joined(sales, customers):
    return {k: tuple({**customers[s["customer_id"]], **s}[c] for c in MART_COLUMNS) for k, s in sales.items() if s["customer_id"] in customers}


class Model:
    """Clean tables, mart and change logs after each run."""

    def __init__(self):
        self.tables = {e.clean_table: {} for e in (SALES, CUSTOMERS)}
        self.logs = {e.clean_table: [] for e in (SALES, CUSTOMERS)}
        self.mart, self.actions, self.past = {}, {}, {}

    def run(self, time, raw):
        for entity in (SALES, CUSTOMERS):
            table = self.tables[entity.clean_table] = dict(self.tables[entity.clean_table])
            for key, new in winners((r for r in raw[entity.raw_table] if r["load_time"] <= time), entity).items():
                old = table.get(key)
                newer = old and new["last_updated"] and old["last_updated"] and new["last_updated"] > old["last_updated"]
                if old is None or newer:
                    table[key] = new
                    self.logs[entity.clean_table].append((time, key, "update" if old else "insert", *[*new.values()][1:]))
        now = joined(self.tables["sales_clean"], self.tables["customers_clean"])
        self.actions = {k: "keep" if k not in now else "update" if k in self.mart else "insert" for k in {*self.mart, *now}}
        self.mart = {**self.mart, **now}
        self.past[time] = (dict(self.tables), self.mart)

    def at(self, time):
        tables, mart = self.past[max(t for t in self.past if t <= time)]
        return SimpleNamespace(mart=mart, **tables)


def values(table):
    return [tuple(r.values()) for r in table.values()]


@pytest.fixture(scope="module")
def raw(spark):
    return {t: [r.asDict() for r in spark.read.parquet(f"{data_dir(SMALL)}/{t}.parquet").collect()] for t in ("raw_sales", "raw_customers")}


@pytest.fixture(scope="module")
def model(raw):
    made = Model()
    for time in sorted({r["load_time"] for rows in raw.values() for r in rows}):
        made.run(time, raw)
    return made


@pytest.fixture
def job(spark):
    return lambda name: rows_of(getattr(jobs, name)(spark, data_dir(SMALL)))


def deliveries(spark, entity):
    """Lines of the accepted files, parsed field by field."""
    targets = {r.file_name: r.target for r in jobs.ingest_landing_folder(spark, data_dir(SMALL)).where("status = 'loaded'").collect()}
    read = {"bigint": int, "date": dt.date.fromisoformat, "timestamp_ntz": dt.datetime.fromisoformat, "string": str}
    found = []
    for file in spark.read.parquet(f"{data_dir(SMALL)}/landing_files.parquet").collect():
        name = file.path.removeprefix("landing/")
        if targets.get(name) == entity.raw_table:
            for line in file.content.splitlines()[1:]:
                row = {}
                for f, text in zip(entity.source, line.split(","), strict=True):
                    kind = f.dataType.simpleString()
                    parse = read.get(kind, lambda t: Decimal(t).quantize(Decimal("0.01"), ROUND_HALF_UP))
                    row[f.name] = None if text in ("", "NULL") else parse(text)
                found.append({**row, "file_name": name, "load_time": jobs.NEXT_LOAD})
    return targets, found


def test_counts_and_tops(model, raw, job):
    sales, customers = (model.tables[e.clean_table] for e in (SALES, CUSTOMERS))
    assert job("mart_total_count") == [(len(model.mart),)]
    counts = [len(raw["raw_sales"]), len(raw["raw_customers"]), *(len(winners(raw[e.raw_table], e)) for e in (SALES, CUSTOMERS)), len(sales), len(customers), len(model.mart)]
    assert_same_rows(job("layer_counts"), [*zip(["raw_sales", "raw_customers", "cleaned_sales", "cleaned_customers", "sales_clean", "customers_clean", "sales_customers_mart"], counts)])
    newest = lambda r: (r["last_updated"] is not None, -(r["last_updated"] or LATE).timestamp() if r["last_updated"] else 0, [*r.values()][0])
    for name, table in (("latest_clean_sales", sales), ("latest_clean_customers", customers)):
        want = [tuple(r.values()) for r in sorted(table.values(), key=newest)[:10]]
        assert [r[1:] if len(r) > len(want[0]) else r for r in job(name)] == want
    want = sorted(model.mart.values(), key=lambda r: (-r[-1], r[0]))[:10]
    assert [r[1:] if len(r) > 8 else r for r in job("top_discounts")] == want
    preview = job("preview_clean_customers")
    assert len({*preview}) == 10 and {*preview} <= {*values(customers)}


def test_ties_and_nulls(model, raw, job):
    ties, nulls = [], []
    for e in (SALES, CUSTOMERS):
        best, groups = winners(raw[e.raw_table], e), {}
        for r in raw[e.raw_table]:
            if valid(r, e) and r["last_updated"] == best[r[e.key]]["last_updated"]:
                groups.setdefault(r[e.key], set()).add(tuple(r[c] for c in e.columns))
        ties += [(e.raw_table, k, best[k]["last_updated"], len(v)) for k, v in groups.items() if len(v) > 1]
        nulls += [(e.clean_table, c, sum(r[c] is None for r in raw[e.raw_table]), sum(r[c] is None for r in best.values())) for c in e.declared_not_null]
    assert ties
    assert_same_rows(job("latest_version_ties"), ties)
    assert_same_rows(job("not_null_check"), nulls)


def test_late_versions_and_stale_rows(model, raw, job):
    stored, late, logs = {}, set(), {}
    for time, key, _, *rest in model.logs["sales_clean"]:
        logs.setdefault(time, {})[key] = rest[-1]
    for time in sorted(model.past):
        for r in raw["raw_sales"]:
            if r["load_time"] == time and valid(r, SALES):
                before = stored.get(r["sale_id"])
                if before and r["last_updated"] and r["last_updated"] <= before:
                    late.add((*(r[c] for c in SALES.columns), time, before))
        stored |= logs.get(time, {})
    assert late
    assert_same_rows(job("ignored_late_versions"), [*late])
    sales = model.tables["sales_clean"]
    now = joined(sales, model.tables["customers_clean"])
    assert_same_rows(job("stale_mart_rows"), [(*r, sales[k]["customer_id"]) for k, r in model.mart.items() if k not in now])


def test_past_states(spark, model, job, tmp_path):
    assert_same_rows(job("restore_sales_clean"), values(model.at(dt.datetime(2025, 12, 15, 1, 30)).sales_clean))
    horizon = dt.datetime(2025, 12, 8, 3)
    last = {}
    for row in model.logs["sales_clean"]:
        if row[0] <= horizon:
            last[row[1]] = row
    assert_same_rows(job("expire_history"), [*last.values(), *(r for r in model.logs["sales_clean"] if r[0] > horizon)])
    then = model.at(dt.datetime(2025, 12, 15, 2, 30))
    for clone in jobs.clone_clean_tables(spark, data_dir(SMALL), str(tmp_path)).collect():
        table = getattr(then, clone.source_table)
        assert clone.row_count == len(table)
        assert_same_rows(rows_of(spark.read.parquet(f"{tmp_path}/{clone.clone_name}")), values(table))


def test_what_roles_see(spark, model, job):
    pairs = {tuple(r) for r in spark.read.parquet(f"{data_dir(SMALL)}/role_region_map.parquet").collect()}
    region = MART_COLUMNS.index("region")
    mapped = {r for _, r in pairs if r is not None}
    assert_same_rows(job("admin_only_mart_rows"), [r for r in model.mart.values() if r[region] not in mapped])
    then = model.at(dt.datetime(2025, 12, 8, 2)).mart
    assert_same_rows(job("mart_rows_for_role_as_of"), [r for r in then.values() if (jobs.ROLE_AS_OF, r[region]) in pairs])


def test_two_batch_merge(raw, job):
    two = Model()
    first = {t: [{**r, "load_time": LATE} for r in rows if r["load_time"] < jobs.SECOND_BATCH_FROM] for t, rows in raw.items()}
    two.run(LATE, first)
    before = dict(two.tables)
    two.run(dt.datetime.max, raw)
    assert_same_rows(job("merge_mart"), [(*r, two.actions[k]) for k, r in two.mart.items()])
    counts = [(n, a, sum(1 for t, _, b, *_ in two.logs[n] if t > LATE and a == b)) for n in before for a in ("insert", "update")]
    counts += [(n, "keep", len(two.tables[n]) - sum(c for m, _, c in counts if m == n)) for n in before]
    counts += [("sales_customers_mart", a, Counter(two.actions.values())[a]) for a in ("insert", "update", "keep")]
    assert_same_rows(job("merge_action_counts"), counts)


def test_deliveries_and_the_next_run(spark, model, raw, job):
    new = {}
    for entity, name in ((SALES, "load_sales_deliveries"), (CUSTOMERS, "load_customer_deliveries")):
        targets, new[entity.raw_table] = deliveries(spark, entity)
        assert new[entity.raw_table]
        assert_same_rows(job(name), [tuple(r.values()) for r in new[entity.raw_table]])
    logged = job("log_loaded_files")
    assert {(r[0], r[2]) for r in logged} == {(f, jobs.NEXT_LOAD) for f in targets} and len(logged) == len(targets)

    counts = Counter(model.tables["sales_clean"].keys() & joined(model.tables["sales_clean"], model.tables["customers_clean"]).keys())
    rerun = {(n, a): c for n, a, c in job("etl_rerun_counts")}
    assert rerun["sales_customers_mart", "update"] == len(counts) and rerun["sales_customers_mart", "keep"] == len(model.mart) - len(counts)
    assert all(c == 0 for (_, a), c in rerun.items() if a == "insert")

    everything = {t: rows + new[t] for t, rows in raw.items()}
    model.run(jobs.NEXT_LOAD, everything)
    assert_same_rows(job("etl_weekly_run"), [(*r, model.actions[k]) for k, r in model.mart.items()])
    fresh = Model()
    fresh.run(jobs.NEXT_LOAD, everything)
    assert job("etl_first_run") == [(len(targets), *(len(t) for t in fresh.tables.values()), len(fresh.mart))]


def test_staged_files(spark, job):
    files = spark.read.parquet(f"{data_dir(SMALL)}/landing_files.parquet").collect()
    direct = {f.path.removeprefix("landing/"): f.content for f in files if f.path.count("/") == 1 and f.path.endswith(".csv")}
    assert_same_rows(job("stage_delivery_files"), [(name, text.count("\n") - 1) for name, text in direct.items()])
