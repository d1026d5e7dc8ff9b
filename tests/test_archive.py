"""The warehouse rebuilt from archived folders, against a row-by-row model."""

from collections import Counter

from conftest import data_dir, rows_of
from quayside.plans import upkeep
from quayside.plans.pipeline import Warehouse
from quayside.schemas import CUSTOMERS, SALES
from quayside.session import fresh_workspace
from test_jobs_by_hand import SMALL, Model


def test_rebuild_from_archive(spark):
    snapshots = spark.read.parquet(f"{data_dir(SMALL)}/landing_snapshots.parquet").where("path < '202509'")
    wh = Warehouse(spark, fresh_workspace(spark, "archive"))
    done = sorted(upkeep.rebuild_from_archive(wh, snapshots).collect(), key=lambda r: r.run_time)
    raw = {e.raw_table: [r.asDict() for r in wh.raw(e).collect()] for e in (SALES, CUSTOMERS)}
    loaded = {(r["file_name"], r["load_time"]) for rows in raw.values() for r in rows}
    model, seen = Model(), set()
    folders = {}
    for path, content in rows_of(snapshots.select("path", "content")):
        run, _, name = path.partition("/")
        files = folders.setdefault(run, {})
        if name.endswith(".csv") and "/" not in name:
            files[name] = content
    assert [f"{r.run_time:%Y%m%d_%H%M%S}" for r in done] == sorted(folders)
    for row, run in zip(done, sorted(folders)):
        time, files = row.run_time, folders[run]
        again = {f for f in files.items() if f in seen}
        new = {f for f in files.items() if (f[0], time) in loaded}
        assert not again & new
        seen |= new
        routed = Counter("sales" in n.lower() or "customers" in n.lower() for n in files)
        assert (row.files_already_loaded, row.files_unrouted) == (len(again), routed[False])
        assert row.files_loaded >= len(new) and row.files_loaded + row.files_rejected == routed[True] - len(again)
        assert row.rows_appended == sum(r["load_time"] == time for rows in raw.values() for r in rows)
        model.run(time, raw)
        assert (row.sales_clean_rows, row.customers_clean_rows, row.total_count) == (*(len(t) for t in model.tables.values()), len(model.mart))
