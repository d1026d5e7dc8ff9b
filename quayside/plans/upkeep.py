"""Repairs, audits and statistics of a warehouse in use."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.columns import FAR_FUTURE, base_name, checksum, ts_lit
from quayside.operators import access, history
from quayside.operators.clean import clamp_negative, first_broken_rule, latest_per_key
from quayside.operators.profile import monthly_revenue
from quayside.plans.pipeline import LOAD_RUNS, MART_TABLE, RUNS_TABLE, STATISTICS_TABLE, TABLES, Warehouse
from quayside.schemas import CUSTOMERS, MART_COLUMNS, SALES
from quayside.sources.landing import discover
from quayside.sources.stage import write_stage

REVENUE_TABLE = "monthly_revenue"
EXTRACTS_TABLE = "role_extracts"


def reconcile_loads(raw_tables: list[DataFrame], load_log: DataFrame) -> DataFrame:
    """Per file name, how often it was logged and how often raw tables hold it."""
    zero = F.lit(0).cast("bigint")
    found = load_log.groupBy("file_name").agg(F.count("*").alias("logged_loads")).withColumns({"raw_loads": zero, "raw_rows": zero})
    for raw in raw_tables:
        loads = raw.groupBy("file_name", "load_time").agg(F.count("*").alias("raw_rows"))
        found = found.unionByName(loads.select("file_name", zero.alias("logged_loads"), F.lit(1).cast("bigint").alias("raw_loads"), "raw_rows"))
    counts = ("logged_loads", "raw_loads", "raw_rows")
    return found.groupBy("file_name").agg(*(F.sum(c).alias(c) for c in counts)).withColumn("balanced", F.col("logged_loads") == F.col("raw_loads"))


def _mart_events(sales_log: DataFrame, customers_log: DataFrame) -> DataFrame:
    """(run_time, rows_inserted, joined): by how much each run's mart merge grows.

    ``joined`` is the change of the number of sales that join a customer. A
    sale version joins from its own commit or its customer's first, whichever
    is later, until the sale's next commit.
    """
    until = F.coalesce(F.lead("commit_time").over(Window.partitionBy("sale_id").orderBy("commit_time")), ts_lit(FAR_FUTURE))
    versions = sales_log.select("sale_id", "customer_id", "commit_time", until.alias("until"))
    known = customers_log.groupBy("customer_id").agg(F.min("commit_time").alias("known"))
    spans = versions.join(known, "customer_id").select("sale_id", F.greatest("commit_time", "known").alias("since"), "until").where("since < until")
    inserted = spans.groupBy("sale_id").agg(F.min("since").alias("run_time")).select("run_time", F.lit(1).alias("rows_inserted"), F.lit(0).alias("joined"))
    ends = F.explode(F.array(F.struct(F.col("since").alias("run_time"), F.lit(1).alias("joined")), F.struct(F.col("until").alias("run_time"), F.lit(-1).alias("joined"))))
    changes = spans.select(ends.alias("end")).select("end.run_time", F.lit(0).alias("rows_inserted"), "end.joined")
    return inserted.unionByName(changes).groupBy("run_time").agg(F.sum("rows_inserted").alias("rows_inserted"), F.sum("joined").alias("joined"))


def record_statistics(wh: Warehouse) -> DataFrame:
    """Store and return what each run's three merges inserted, updated and kept.

    All runs follow from the change logs in one pass. A mart sale that joins
    again counts as updated, even if its values stay the same.
    """
    logs = {e.clean_table: wh.change_log(e.clean_table) for e in (SALES, CUSTOMERS)}
    by_run = Window.partitionBy("merge_name").orderBy("run_time")
    names = [*logs, MART_TABLE]
    runs = wh.runs()
    spine = wh.spark.createDataFrame([(t, n) for t in runs for n in names], "run_time timestamp_ntz, merge_name string")
    joined = F.lit(None).cast("bigint").alias("joined")
    counted = _mart_events(*logs.values()).select("run_time", F.lit(MART_TABLE).alias("merge_name"), "rows_inserted", F.lit(0).cast("bigint").alias("rows_updated"), "joined")
    for name, log in logs.items():
        of = lambda action: F.count_if(F.col("action") == action)
        per_run = log.groupBy(F.col("commit_time").alias("run_time")).agg(of("insert").alias("rows_inserted"), of("update").alias("rows_updated"))
        counted = counted.unionByName(per_run.select("run_time", F.lit(name).alias("merge_name"), "rows_inserted", "rows_updated", joined))
    filled = spine.join(counted, ["run_time", "merge_name"], "left").fillna(0, ["rows_inserted", "rows_updated", "joined"])
    is_mart = F.col("merge_name") == MART_TABLE
    totals = filled.withColumns({"total_count": F.sum("rows_inserted").over(by_run), "joined": F.sum("joined").over(by_run)})
    totals = totals.withColumn("rows_updated", F.when(is_mart, F.col("joined") - F.col("rows_inserted")).otherwise(F.col("rows_updated")))
    kept = (F.col("total_count") - F.col("rows_inserted") - F.col("rows_updated")).alias("rows_kept")
    rows = totals.select("run_time", "merge_name", "rows_inserted", "rows_updated", kept, "total_count")
    wh.store.write_commits(STATISTICS_TABLE, rows, "run_time", "statistics", runs)
    return wh.statistics()


def mart_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Sales whose mart row was ``removed``, ``added`` or ``changed``, with the new values."""
    values = MART_COLUMNS[1:]
    sides = [mart.select("sale_id", F.struct(*values).alias(name)) for mart, name in ((before, "old"), (after, "new"))]
    change = F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added").otherwise("changed")
    both = sides[0].join(sides[1], "sale_id", "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    return both.select("sale_id", change.alias("change"), *(F.col("new")[c].alias(c) for c in values))


def insert_full_price_sales(wh: Warehouse, raw_sales: DataFrame, now) -> DataFrame:
    """Insert complete sales that only lacked a discount; returns the new rows.

    They are inserted without a discount, so that the column's default applies.
    Sales that are in the table already stay as they are.
    """
    complete = F.col("product_id").isNotNull() & F.col("store_id").isNotNull() & F.col("amount").isNotNull()
    candidates = raw_sales.where((first_broken_rule(SALES) == "no_discount") & complete)
    missing = candidates.join(wh.clean_table(SALES).select("sale_id"), "sale_id", "left_anti")
    winners = clamp_negative(latest_per_key(missing, SALES), "amount").drop("discount_applied")
    return wh.insert(SALES.clean_table, winners, now).select(*SALES.columns)


def repair_regions(wh: Warehouse, role_map: DataFrame, now) -> DataFrame:
    """Replace mart regions that differ from an allowed one in case or white space only.

    Returns sale_id, old_region and new_region of the replaced rows.
    """
    plain = lambda c: F.regexp_replace(F.lower(c), r"(?U)\s+", "")
    allowed = role_map.where("allowed_region is not null").select("allowed_region").distinct()
    spelled = allowed.groupBy(plain("allowed_region").alias("plain")).agg(F.min("allowed_region").alias("new_region"))
    mart = wh.mart()
    odd = mart.where("region is not null").join(allowed, mart.region == allowed.allowed_region, "left_anti")
    repaired = odd.withColumn("plain", plain("region")).join(spelled, "plain").withColumnRenamed("region", "old_region").checkpoint()
    rows = repaired.withColumnRenamed("new_region", "region").select(*MART_COLUMNS)
    wh.insert(MART_TABLE, rows, now, action="update")
    return repaired.select("sale_id", "old_region", "new_region")


def _by_run(snapshots: DataFrame) -> DataFrame:
    """A delivery listing per run, from paths that start with the run's time."""
    within = F.concat(F.lit("landing/"), F.expr("substr(path, instr(path, '/') + 1)"))
    return snapshots.withColumns({"run": F.substring_index("path", "/", 1), "path": within})


def stage_snapshots(snapshots: DataFrame, stage: str) -> DataFrame:
    """Stage the landing folder as each run found it; returns every staged copy.

    ``snapshots`` is a delivery listing whose paths start with the run's time.
    A copy replaces the one of the same name that an earlier run staged.
    """
    copies = discover(_by_run(snapshots).select("run", "path", "content"))
    for row in copies.select("run").distinct().orderBy("run").collect():
        write_stage(copies.where(F.col("run") == row.run), stage)
    by_name = Window.partitionBy("file_name").orderBy("run_time")
    staged = copies.select(F.to_timestamp_ntz("run", F.lit("yyyyMMdd_HHmmss")).alias("run_time"), base_name(F.col("path")).alias("file_name"), checksum(F.col("content")).alias("checksum"))
    return staged.withColumns({"replaced_run": F.lag("run_time").over(by_name), "replaced_by_run": F.lead("run_time").over(by_name)})


def record_revenue(wh: Warehouse, sales_log: DataFrame, runs: list) -> DataFrame:
    """Store each run's monthly revenue with the run, and return all of it."""
    figures = monthly_revenue(sales_log, runs)
    wh.store.write_commits(REVENUE_TABLE, figures, "run_time", "revenue", runs, cluster_by="month")
    return wh.store.read(REVENUE_TABLE, figures.schema)


def sync_extracts(wh: Warehouse, mart_log: DataFrame, role_map: DataFrame, runs: list) -> DataFrame:
    """Bring each role's copy of the mart up to date run by run; returns the changes.

    ``role_extract`` reads a copy.
    """
    changes = access.extract_changes(mart_log, role_map)
    wh.store.write_commits(EXTRACTS_TABLE, changes, "run_time", "sync", runs, dealt=True)
    return wh.store.read(EXTRACTS_TABLE, changes.schema)


def role_extract(changes: DataFrame, role: str) -> DataFrame:
    """A role's copy of the mart, from the stored changes of all copies."""
    last = changes.where(F.col("role_name") == role).groupBy("sale_id").agg(F.max_by(F.struct("change", *MART_COLUMNS[1:]), "run_time").alias("row"))
    return last.where("row.change != 'delete'").select("sale_id", *[F.col("row")[c].alias(c) for c in MART_COLUMNS[1:]])


def erase_customers(wh: Warehouse, customer_ids: list[int]) -> DataFrame:
    """Take customers out of the raw, clean and mart tables and all their earlier states.

    Tables of sales stay whole. Where an erased mart row had replaced one of another
    customer, that one must not come back, so a row with the sale's id alone marks the
    place. Returns per table and run the rows that went and those left, as of that run:
    table_name, run_time, rows_erased, rows_left.
    """
    asked = F.coalesce(F.col("customer_id").isin(customer_ids), F.lit(False))
    runs = wh.runs()
    keys = {CUSTOMERS.raw_table: None, CUSTOMERS.clean_table: CUSTOMERS.key, MART_TABLE: SALES.key}

    def counts(counted, name: str) -> DataFrame:
        """Rows of all three tables after each run, read now, since files will be replaced."""
        found = None
        for table, key in keys.items():
            if key is None:
                steps = wh.raw(CUSTOMERS).where(counted).select(F.col("load_time").alias("t"), F.lit(1).alias("n"))
                rows = history.running_rows(steps, runs)
            else:
                rows = history.rows_per_run(wh.change_log(table), key, runs, counted)
            rows = rows.select(F.lit(table).alias("table_name"), "run_time", F.col("rows").alias(name))
            found = rows if found is None else found.unionByName(rows)
        return found.checkpoint()

    erased = counts(asked, "rows_erased")
    for table in keys:
        kept = {c: F.col(c) for c in ("commit_time", "sale_id")} | {"action": F.lit(history.ERASED)}
        wh.store.erase(table, TABLES[table], asked, kept if table == MART_TABLE else None)
    return erased.join(counts(F.lit(True), "rows_left"), ["table_name", "run_time"])


def rebuild_from_archive(wh: Warehouse, snapshots: DataFrame) -> DataFrame:
    """Load archived landing folders run by run and merge them; returns what each run did.

    ``snapshots`` is as for ``stage_snapshots``, and ``wh`` a new warehouse. Only the
    loads depend on each other, through the load log; the merges of all runs are
    derived in one pass. Rows never leave the merged tables, so their sizes follow
    from the rows that runs inserted.
    """
    listing = _by_run(snapshots)
    times = {r.run: dt.datetime.strptime(r.run, "%Y%m%d_%H%M%S") for r in listing.select("run").distinct().collect()}
    for run in sorted(times):
        wh.ingest(listing.where(F.col("run") == run).drop("run"), times[run])
    wh.rebuild()
    statuses = ("loaded", "already_loaded", "rejected", "unrouted")
    files = wh.store.read(RUNS_TABLE, LOAD_RUNS).groupBy(F.col("load_time").alias("run_time")).agg(
        *[F.count_if(F.col("status") == s).alias(f"files_{s}") for s in statuses], F.sum("rows_appended").alias("rows_appended")
    )
    done = wh.spark.createDataFrame([(t,) for t in times.values()], "run_time timestamp_ntz").join(files, "run_time", "left")
    sizes = {SALES.clean_table: "sales_clean_rows", CUSTOMERS.clean_table: "customers_clean_rows", MART_TABLE: "total_count"}
    for table, name in sizes.items():
        inserted = wh.change_log(table).where("action = 'insert'").groupBy(F.col("commit_time").alias("run_time")).agg(F.count("*").alias(name))
        done = done.join(inserted, "run_time", "left")
    done = done.fillna(0)
    # One row per run.
    so_far = Window.orderBy("run_time")
    return done.withColumns({name: F.sum(name).over(so_far) for name in sizes.values()})
