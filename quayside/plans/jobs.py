"""Ready-to-run jobs over a folder of delivered tables.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds
``raw_sales``, ``raw_customers``, ``landing_files``, ``file_load_log`` and
``role_region_map`` as Parquet, and returns a DataFrame. Jobs that write use
a fresh warehouse folder below the session's shared folder
(``spark.checkpoint.dir``) and return what they read back. Parameters that
fix a job's clock or role are stated below.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import snapshot_name, ts_lit
from quayside.operators import access, clean, history, profile, reports
from quayside.operators.merge import action_counts, always, checked_upsert, newer_version, upsert
from quayside.plans import upkeep
from quayside.plans.pipeline import LOG_TABLE, MART_TABLE, ROLES_TABLE, HistoryUnavailable, Warehouse, mart_action_counts
from quayside.plans.replay import Replay
from quayside.schemas import CUSTOMERS, MART_COLUMNS, SALES
from quayside.session import configure, fresh_workspace
from quayside.sources import landing
from quayside.sources.stage import stage_files
from quayside.sources.store import MERGED
from quayside.streaming.revenue import revenue, start_revenue

# The next weekly load, after the last delivered one.
NEXT_LOAD = _dt.datetime(2025, 12, 22, 2, 0, 0)
# Deliveries loaded before this instant form the first batch of the two-batch merges.
SECOND_BATCH_FROM = _dt.datetime(2025, 11, 1, 0, 0, 0)
# Placeholder written where a customer has no email, when that option is on.
EMAIL_PLACEHOLDER = "unknown@example.invalid"
# Role used by the single-role mart read, and the one used for the as-of read.
ROLE = "EUROPE"
ROLE_AS_OF = "ASIA"
# The sales delivery that is taken out of the warehouse.
BAD_DELIVERY = "sales_export_20251208_n000.csv"
# Customers who asked to be erased.
ERASED_CUSTOMERS = [5000000001, 5000000005, 5000000006]
# A role with no map entry, read through the secure view.
UNMAPPED_ROLE = "ANALYST"
TOP_K = 10
# Bytes of files that the revenue stream reads in one batch.
REVENUE_BATCH = 1 << 28


def _t(text: str) -> _dt.datetime:
    return _dt.datetime.fromisoformat(text)


# -- inputs ------------------------------------------------------------------
def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _raw(spark, d):
    return read_table(spark, d, "raw_sales"), read_table(spark, d, "raw_customers")


def _warehouse(spark: SparkSession, d: str, label: str) -> Warehouse:
    configure(spark)
    wh = Warehouse(spark, fresh_workspace(spark, label))
    raw_s, raw_c = _raw(spark, d)
    return wh.adopt(raw_s, raw_c, read_table(spark, d, "file_load_log"))


def _rebuilt(spark: SparkSession, d: str, label: str) -> Warehouse:
    wh = _warehouse(spark, d, label)
    wh.rebuild()
    return wh


def _replayed(spark: SparkSession, d: str) -> Replay:
    configure(spark)
    return Replay(*_raw(spark, d))


# -- cleaning ----------------------------------------------------------------
def clean_sales(spark: SparkSession, d: str) -> DataFrame:
    """Newest valid version of each sale, negative amounts set to zero."""
    return clean.clean_sales(read_table(spark, d, "raw_sales"))


def clean_customers(spark: SparkSession, d: str) -> DataFrame:
    """Newest complete version of each customer."""
    return clean.clean_customers(read_table(spark, d, "raw_customers"))


def clean_customers_initcap(spark: SparkSession, d: str) -> DataFrame:
    """Clean customers with names in initial-capital form."""
    return clean.clean_customers(read_table(spark, d, "raw_customers"), initcap=True)


def clean_customers_email_placeholder(spark: SparkSession, d: str) -> DataFrame:
    """Clean customers where a missing email is filled with a placeholder."""
    return clean.clean_customers(read_table(spark, d, "raw_customers"), email_placeholder=EMAIL_PLACEHOLDER)


def latest_sale_version(spark: SparkSession, d: str) -> DataFrame:
    """Newest delivered version of every sale, valid or not."""
    return clean.latest_delivered_version(read_table(spark, d, "raw_sales"), SALES)


def latest_customer_version(spark: SparkSession, d: str) -> DataFrame:
    """Newest delivered version of every customer, complete or not."""
    return clean.latest_delivered_version(read_table(spark, d, "raw_customers"), CUSTOMERS)


def _quarantine(spark: SparkSession, d: str, entity) -> DataFrame:
    configure(spark)
    rejects = clean.validation_rejects(read_table(spark, d, entity.raw_table), entity)
    path = f"{fresh_workspace(spark, 'quarantine')}/{entity.raw_table}_rejects"
    rejects.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def sales_validation_rejects(spark: SparkSession, d: str) -> DataFrame:
    """Raw sales lines cleaning drops, with the first rule broken, written to quarantine."""
    return _quarantine(spark, d, SALES)


def customers_validation_rejects(spark: SparkSession, d: str) -> DataFrame:
    """Raw customer lines cleaning drops, with the first rule broken, written to quarantine."""
    return _quarantine(spark, d, CUSTOMERS)


def not_null_check(spark: SparkSession, d: str) -> DataFrame:
    """Nulls in declared NOT NULL columns, in raw input and in the rows a merge would write."""
    raw_s, raw_c = _raw(spark, d)
    parts = []
    for entity, raw, winners in ((SALES, raw_s, clean.clean_sales(raw_s)), (CUSTOMERS, raw_c, clean.clean_customers(raw_c))):
        cols = entity.declared_not_null
        raw_counts = raw.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        win_counts = winners.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(
            _unpivot_counts(raw_counts, cols, "raw_null_rows")
            .join(_unpivot_counts(win_counts, cols, "winner_null_rows"), "column_name")
            .select(F.lit(entity.clean_table).alias("table_name"), "column_name", "raw_null_rows", "winner_null_rows")
        )
    return parts[0].unionByName(parts[1])


def _unpivot_counts(counts: DataFrame, cols, name: str) -> DataFrame:
    """One-row counts per column turned into (column_name, count) rows."""
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias(name)) for c in cols]
    return counts.select(F.explode(F.array(*pairs)).alias("_s")).select("_s.*")


def duplicate_key_report(spark: SparkSession, d: str) -> DataFrame:
    """Raw keys that are null or delivered more than once, with distinct version counts."""
    raw_s, raw_c = _raw(spark, d)
    return clean.duplicate_keys(raw_s, SALES).unionByName(clean.duplicate_keys(raw_c, CUSTOMERS))


def latest_version_ties(spark: SparkSession, d: str) -> DataFrame:
    """Keys whose newest valid versions tie on last_updated but differ in content."""
    raw_s, raw_c = _raw(spark, d)
    return clean.latest_version_ties(raw_s, SALES).unionByName(clean.latest_version_ties(raw_c, CUSTOMERS))


def build_mart_fresh(spark: SparkSession, d: str) -> DataFrame:
    """One-shot join of clean sales and clean customers into mart rows."""
    raw_s, raw_c = _raw(spark, d)
    return history.join_sales_customers(clean.clean_sales(raw_s), clean.clean_customers(raw_c))


def orphan_clean_sales(spark: SparkSession, d: str) -> DataFrame:
    """Clean sales whose customer has no clean record."""
    raw_s, raw_c = _raw(spark, d)
    customers = clean.clean_customers(raw_c).select("customer_id")
    return clean.clean_sales(raw_s).join(customers, "customer_id", "left_anti").select(*SALES.columns)


def latest_raw_sales(spark: SparkSession, d: str) -> DataFrame:
    """The ten most recently updated raw sales lines."""
    raw = read_table(spark, d, "raw_sales")
    order = [F.col("last_updated").desc_nulls_first()] + [F.col(c).asc_nulls_last() for c in SALES.raw_columns if c != "last_updated"]
    return reports.top_k(raw, order, TOP_K)


def latest_raw_customers(spark: SparkSession, d: str) -> DataFrame:
    """The ten most recently updated raw customer lines."""
    raw = read_table(spark, d, "raw_customers")
    order = [F.col("last_updated").desc_nulls_first()] + [F.col(c).asc_nulls_last() for c in CUSTOMERS.raw_columns if c != "last_updated"]
    return reports.top_k(raw, order, TOP_K)


def load_history(spark: SparkSession, d: str) -> DataFrame:
    """The whole load log, newest load first, numbered."""
    log = read_table(spark, d, "file_load_log").select("file_name", "checksum", "load_time")
    order = [F.col("load_time").desc(), F.col("file_name").asc(), F.col("checksum").asc_nulls_last()]
    return reports.positions(log, order)


# -- the weekly runs, rebuilt ------------------------------------------------
def replay_sales_clean(spark: SparkSession, d: str) -> DataFrame:
    """sales_clean as the weekly runs left it."""
    return _rebuilt(spark, d, "replay").clean_table(SALES)


def replay_customers_clean(spark: SparkSession, d: str) -> DataFrame:
    """customers_clean as the weekly runs left it."""
    return _rebuilt(spark, d, "replay").clean_table(CUSTOMERS)


def replay_mart(spark: SparkSession, d: str) -> DataFrame:
    """The sales-customer mart as the weekly runs left it, stale rows included."""
    return _rebuilt(spark, d, "replay").mart()


def sales_clean_change_log(spark: SparkSession, d: str) -> DataFrame:
    """Every row version the weekly sales merges inserted or updated."""
    log = _rebuilt(spark, d, "replay").change_log(SALES.clean_table)
    return log.select("commit_time", "sale_id", "action", *SALES.columns[1:])


def customers_clean_change_log(spark: SparkSession, d: str) -> DataFrame:
    """Every row version the weekly customer merges inserted or updated."""
    return _rebuilt(spark, d, "replay").change_log(CUSTOMERS.clean_table)


def mart_change_log(spark: SparkSession, d: str) -> DataFrame:
    """Every mart row version that the weekly runs wrote, stamped with the run time."""
    log = _rebuilt(spark, d, "replay").change_log(MART_TABLE)
    return log.select("commit_time", "sale_id", "action", *MART_COLUMNS[1:])


def stale_mart_rows(spark: SparkSession, d: str) -> DataFrame:
    """Mart rows left behind because their sale no longer joins a clean customer."""
    wh = _replayed(spark, d)
    sales = wh.clean_table(SALES)
    joined = history.join_sales_customers(sales, wh.clean_table(CUSTOMERS)).select("sale_id")
    stale = wh.mart().join(joined, "sale_id", "left_anti")
    current = sales.select("sale_id", F.col("customer_id").alias("current_customer_id"))
    return stale.join(current, "sale_id", "left").select(*MART_COLUMNS, "current_customer_id")


def mart_total_count(spark: SparkSession, d: str) -> DataFrame:
    """Number of mart rows, the figure each run returns."""
    return _replayed(spark, d).mart().agg(F.count(F.lit(1)).cast("bigint").alias("total_count"))


def layer_counts(spark: SparkSession, d: str) -> DataFrame:
    """Row counts of every layer, raw through clean and merged to the mart."""
    raw_s, raw_c = _raw(spark, d)
    wh = _replayed(spark, d)
    layers = [
        ("raw_sales", raw_s),
        ("raw_customers", raw_c),
        ("cleaned_sales", clean.clean_sales(raw_s)),
        ("cleaned_customers", clean.clean_customers(raw_c)),
        ("sales_clean", wh.clean_table(SALES)),
        ("customers_clean", wh.clean_table(CUSTOMERS)),
        ("sales_customers_mart", wh.mart()),
    ]
    out = None
    for name, df in layers:
        part = reports.count_rows(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def top_discounts(spark: SparkSession, d: str) -> DataFrame:
    """The ten mart sales with the highest discount, and who bought them."""
    mart = _replayed(spark, d).mart()
    return reports.top_k(mart, [F.col("discount_applied").desc_nulls_first(), F.col("sale_id").asc()], TOP_K)


def latest_clean_sales(spark: SparkSession, d: str) -> DataFrame:
    """The ten most recently updated rows of sales_clean."""
    t = _replayed(spark, d).clean_table(SALES).select(*SALES.columns)
    return reports.top_k(t, [F.col("last_updated").desc_nulls_first(), F.col("sale_id").asc()], TOP_K)


def latest_clean_customers(spark: SparkSession, d: str) -> DataFrame:
    """The ten most recently updated rows of customers_clean."""
    t = _replayed(spark, d).clean_table(CUSTOMERS).select(*CUSTOMERS.columns)
    return reports.top_k(t, [F.col("last_updated").desc_nulls_first(), F.col("customer_id").asc()], TOP_K)


def preview_clean_customers(spark: SparkSession, d: str) -> DataFrame:
    """Any ten rows of customers_clean, as a sample look."""
    return _replayed(spark, d).clean_table(CUSTOMERS).select(*CUSTOMERS.columns).limit(TOP_K)


def ignored_late_versions(spark: SparkSession, d: str) -> DataFrame:
    """Valid sales versions that arrived after an equal or newer version was stored.

    For each distinct valid raw row, the stored row just before the run at
    its load time comes from an as-of lookup into the change log (strictly
    before the run), keyed by sale and load time, then joined back.
    """
    wh = _replayed(spark, d)
    raw = read_table(spark, d, "raw_sales")
    valid = clean.valid_rows(raw, SALES).select(*SALES.columns, "load_time").distinct()
    log = wh.change_log(SALES).select("sale_id", F.col("commit_time").alias("_t"), F.col("last_updated").alias("_v"))
    stored = history.as_of_lookup(
        valid.select("sale_id", F.col("load_time").alias("_t")), log.select("sale_id", "_t", F.struct(F.col("_v").alias("lu")).alias("_v")), "sale_id", strict=True
    ).select("sale_id", F.col("_t").alias("load_time"), F.col("_v.lu").alias("stored_last_updated"))
    return (
        valid.join(stored, ["sale_id", "load_time"])
        .where(F.col("last_updated").isNotNull() & F.col("stored_last_updated").isNotNull() & (F.col("last_updated") <= F.col("stored_last_updated")))
        .select(*SALES.columns, "load_time", "stored_last_updated")
    )


def etl_rerun_counts(spark: SparkSession, d: str) -> DataFrame:
    """Action counts when the last weekly run is repeated with no new deliveries."""
    wh = _rebuilt(spark, d, "rerun")
    last = max(wh.runs())
    counts = {}
    for entity in (SALES, CUSTOMERS):
        counts[entity.clean_table] = wh.merge_entity(entity, last)
    merged = wh.merge_mart(last)
    rows = [(name, a, int(c[a])) for name, c in counts.items() for a in ("insert", "update", "keep")]
    clean_counts = spark.createDataFrame(rows, "merge_name string, action string, rows bigint")
    return clean_counts.unionByName(mart_action_counts(merged))


# -- two-batch merges --------------------------------------------------------
def _two_batches(spark, d):
    raw_s, raw_c = _raw(spark, d)
    first = F.col("load_time") < ts_lit(SECOND_BATCH_FROM)
    return raw_s.where(first), raw_s, raw_c.where(first), raw_c


def _merge_written(spark: SparkSession, merged: DataFrame, name: str) -> DataFrame:
    """Write a merged table (with its action column) and read it back."""
    path = f"{fresh_workspace(spark, 'merge')}/{name}"
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _merged_entity(spark, entity, first, both):
    return checked_upsert(
        clean.clean_entity(first, entity), clean.clean_entity(both, entity), entity.key, newer_version(entity.version),
        entity.declared_not_null, entity.clean_table, entity.columns, write=lambda merged: _merge_written(spark, merged, entity.clean_table),
    )


def _merged_sales(spark, d):
    return _merged_entity(spark, SALES, *_two_batches(spark, d)[:2])


def _merged_customers(spark, d):
    return _merged_entity(spark, CUSTOMERS, *_two_batches(spark, d)[2:])


def merge_sales(spark: SparkSession, d: str) -> DataFrame:
    """Second delivery's sales upserted into sales_clean, newer versions only."""
    configure(spark)
    return _merged_sales(spark, d)


def merge_customers(spark: SparkSession, d: str) -> DataFrame:
    """Second delivery's customers upserted into customers_clean, newer versions only."""
    configure(spark)
    return _merged_customers(spark, d)


def _merged_mart(spark, d, sales, customers):
    b1s, _, b1c, _ = _two_batches(spark, d)
    target = history.join_sales_customers(clean.clean_sales(b1s), clean.clean_customers(b1c))
    source = history.join_sales_customers(sales.drop("action"), customers.drop("action"))
    return _merge_written(spark, upsert(target, source, "sale_id", always, MART_COLUMNS), MART_TABLE)


def merge_mart(spark: SparkSession, d: str) -> DataFrame:
    """The join of the merged clean tables upserted into the mart, every match overwritten."""
    configure(spark)
    return _merged_mart(spark, d, _merged_sales(spark, d), _merged_customers(spark, d))


def merge_action_counts(spark: SparkSession, d: str) -> DataFrame:
    """Rows inserted, updated and kept by each merge of the second delivery."""
    configure(spark)
    sales, customers = _merged_sales(spark, d), _merged_customers(spark, d)
    mart = _merged_mart(spark, d, sales, customers)
    return (
        action_counts(sales, SALES.clean_table)
        .unionByName(action_counts(customers, CUSTOMERS.clean_table))
        .unionByName(action_counts(mart, MART_TABLE))
    )


# -- point-in-time reads -----------------------------------------------------
def sales_clean_as_of(spark: SparkSession, d: str) -> DataFrame:
    """sales_clean as it stood ten minutes before 2025-12-15 02:05."""
    now = _t("2025-12-15 02:05:00")
    return _replayed(spark, d).as_of(SALES.clean_table, now - _dt.timedelta(minutes=10), now)


def customers_clean_as_of(spark: SparkSession, d: str) -> DataFrame:
    """customers_clean as it stood at 2025-12-10 12:00 (now 2025-12-15 02:05)."""
    return _replayed(spark, d).as_of(CUSTOMERS.clean_table, _t("2025-12-10 12:00:00"), _t("2025-12-15 02:05:00"))


def mart_as_of(spark: SparkSession, d: str) -> DataFrame:
    """The mart as it stood at 2025-12-08 02:00 (now 2025-12-15 01:00)."""
    return _replayed(spark, d).as_of(MART_TABLE, _t("2025-12-08 02:00:00"), _t("2025-12-15 01:00:00"))


def sales_clean_hour_ago(spark: SparkSession, d: str) -> DataFrame:
    """sales_clean as it stood 3600 seconds before 2025-12-15 03:00."""
    now = _t("2025-12-15 03:00:00")
    return _replayed(spark, d).as_of(SALES.clean_table, now - _dt.timedelta(seconds=3600), now)


def mart_rows_for_role_as_of(spark: SparkSession, d: str) -> DataFrame:
    """The mart as ASIA saw it at 2025-12-08 02:00, under today's role map."""
    mart = _replayed(spark, d).as_of(MART_TABLE, _t("2025-12-08 02:00:00"), _t("2025-12-15 01:00:00"))
    return access.row_policy(mart, read_table(spark, d, "role_region_map"), ROLE_AS_OF)


def raw_sales_as_of(spark: SparkSession, d: str) -> DataFrame:
    """raw_sales as it stood at 2025-12-10 00:00 (now 2025-12-15 03:00)."""
    ts, now = _t("2025-12-10 00:00:00"), _t("2025-12-15 03:00:00")
    raw = read_table(spark, d, "raw_sales")
    if ts < now - _dt.timedelta(days=7):
        raise history_error(ts, now)
    first = raw.agg(F.min("load_time")).first()[0]
    if first is None or ts < first:
        raise history_error(ts, now)
    return raw.where(F.col("load_time") <= ts_lit(ts))


def history_error(ts, now):
    return HistoryUnavailable(f"raw_sales: {ts} is outside the kept history at {now}")


def clone_clean_tables(spark: SparkSession, d: str, folder: str | None = None) -> DataFrame:
    """Snapshot both clean tables as of an hour before 2025-12-15 03:30 into new named tables.

    They go into ``folder``, a new one if None. If it holds a table of either
    name, nothing is written.
    """
    now = _t("2025-12-15 03:30:00")
    ts = now - _dt.timedelta(seconds=3600)
    names = {}
    for entity in (CUSTOMERS, SALES):
        names[entity.clean_table] = spark.range(1).select(snapshot_name(entity.clean_table, ts_lit(now))).first()[0]
    clone_root = folder or fresh_workspace(spark, "clones")
    replay = _replayed(spark, d)
    snapshots = {e.clean_table: replay.as_of(e.clean_table, ts, now) for e in (CUSTOMERS, SALES)}
    taken = [n for n in names.values() if _table_exists(spark, f"{clone_root}/{n}")]
    if taken:
        raise FileExistsError(f"clone tables already exist: {taken}; nothing written")
    rows = []
    for table, df in snapshots.items():
        path = f"{clone_root}/{names[table]}"
        df.write.mode("errorifexists").parquet(path)
        rows.append((names[table], table, ts, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "clone_name string, source_table string, as_of timestamp_ntz, row_count bigint")


def _table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException:
        return False


def restore_sales_clean(spark: SparkSession, d: str) -> DataFrame:
    """sales_clean as of an hour before 2025-12-15 02:30, written to sales_clean_restored."""
    now = _t("2025-12-15 02:30:00")
    wh = _warehouse(spark, d, "restore")
    past = _replayed(spark, d).as_of(SALES.clean_table, now - _dt.timedelta(seconds=3600), now)
    path = f"{wh.root}/sales_clean_restored"
    past.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def expire_history(spark: SparkSession, d: str) -> DataFrame:
    """sales_clean history kept once the 7-day retention before 2025-12-15 03:00 expires."""
    now = _t("2025-12-15 03:00:00")
    horizon = now - _dt.timedelta(days=7)
    wh = _rebuilt(spark, d, "expire")
    log = wh.change_log(SALES.clean_table)
    kept = history.expire(log, SALES, horizon)
    base = kept.where(F.col("commit_time") <= ts_lit(horizon))
    wh.store.expire_before(SALES.clean_table, horizon, base)
    out = wh.change_log(SALES.clean_table)
    return out.select("commit_time", "sale_id", "action", *SALES.columns[1:])


# -- row policy --------------------------------------------------------------
def mart_rows_for_role(spark: SparkSession, d: str) -> DataFrame:
    """The mart as EUROPE sees it under the region row policy."""
    mart = _replayed(spark, d).mart()
    return access.row_policy(mart, read_table(spark, d, "role_region_map"), ROLE)


def visible_rows_per_role(spark: SparkSession, d: str) -> DataFrame:
    """How many mart rows each role can see."""
    mart = _replayed(spark, d).mart()
    return access.visible_counts(mart, read_table(spark, d, "role_region_map"))


def admin_only_mart_rows(spark: SparkSession, d: str) -> DataFrame:
    """Mart rows no mapped role can see."""
    mart = _replayed(spark, d).mart()
    return access.admin_only(mart, read_table(spark, d, "role_region_map"))


def secure_mart_view(spark: SparkSession, d: str) -> DataFrame:
    """The secure view read in turn by every role, plus the admin and an unmapped role."""
    mart = _replayed(spark, d).mart().checkpoint()
    role_map = read_table(spark, d, "role_region_map")
    view = access.create_secure_view(spark, mart, role_map)
    roles = [r.role_name for r in role_map.select("role_name").where(F.col("role_name").isNotNull()).distinct().collect()]
    out = None
    for role in [access.ADMIN_ROLE, *sorted(set(roles) - {access.ADMIN_ROLE}), UNMAPPED_ROLE]:
        access.set_reader_role(spark, role)
        part = spark.table(view).select(F.lit(role).alias("role_name"), *MART_COLUMNS).checkpoint()
        out = part if out is None else out.unionByName(part)
    return out


# -- landing folder ----------------------------------------------------------
def _landing(spark, d):
    return read_table(spark, d, "landing_files")


def discover_landing_files(spark: SparkSession, d: str) -> DataFrame:
    """Delivery files a load would pick up from the landing folder."""
    return landing.discover(_landing(spark, d)).select("file_name", "length", "modified_at")


def route_landing_files(spark: SparkSession, d: str) -> DataFrame:
    """Each discovered file with the raw table it loads into, or null."""
    return landing.route(landing.discover(_landing(spark, d))).select("file_name", "target")


def _pending(spark, d):
    routed = landing.route(landing.discover(_landing(spark, d)))
    return landing.skip_loaded(routed, read_table(spark, d, "file_load_log"))


def skip_loaded_files(spark: SparkSession, d: str) -> DataFrame:
    """Routed files not already loaded with the same name and content."""
    return _pending(spark, d).select("file_name", "target", "checksum")


def validate_delivery_files(spark: SparkSession, d: str) -> DataFrame:
    """Each file to load checked against its target's CSV layout."""
    return landing.validate(_pending(spark, d))


def rejected_file_report(spark: SparkSession, d: str) -> DataFrame:
    """Each bad line of the rejected files, with its first failing field and why."""
    return landing.rejected_lines(_pending(spark, d))


def _load(spark: SparkSession, d: str, entity) -> DataFrame:
    wh = _warehouse(spark, d, "load")
    pending = _pending(spark, d)
    parsed = landing.parse_once(pending)
    accepted = landing.validate(pending, parsed).where("accepted")
    rows = landing.delivered_rows(parsed, accepted, entity.raw_table, ts_lit(NEXT_LOAD))
    got = wh.store.write_commit(entity.raw_table, rows, NEXT_LOAD, "append")
    return wh.store.read_commit(entity.raw_table, entity.raw_schema, NEXT_LOAD, got["attempt"])


def load_sales_deliveries(spark: SparkSession, d: str) -> DataFrame:
    """Lines of accepted new sales files appended to raw_sales."""
    return _load(spark, d, SALES)


def load_customer_deliveries(spark: SparkSession, d: str) -> DataFrame:
    """Lines of accepted new customer files appended to raw_customers."""
    return _load(spark, d, CUSTOMERS)


def log_loaded_files(spark: SparkSession, d: str) -> DataFrame:
    """Load-log rows for every file the load appended, written after the rows."""
    wh = _warehouse(spark, d, "load")
    listing = _landing(spark, d)
    wh.ingest(listing, NEXT_LOAD)
    written = [attempt for t, _, attempt in wh.store.commit_list(LOG_TABLE) if t == NEXT_LOAD]
    return wh.store.read_commit(LOG_TABLE, wh.load_log().schema, NEXT_LOAD, written[-1])


def ingest_landing_folder(spark: SparkSession, d: str) -> DataFrame:
    """One whole load run over the landing folder."""
    return _warehouse(spark, d, "ingest").ingest(_landing(spark, d), NEXT_LOAD)


def stage_delivery_files(spark: SparkSession, d: str) -> DataFrame:
    """Discovered delivery files copied to a gzip stage, and everything staged listed."""
    configure(spark)
    stage = f"{fresh_workspace(spark, 'stage')}/stage"
    return stage_files(landing.discover(_landing(spark, d)), stage)


# -- whole runs --------------------------------------------------------------
def etl_first_run(spark: SparkSession, d: str) -> DataFrame:
    """The whole job from empty clean tables: load, clean, merge, build the mart, count."""
    wh = _warehouse(spark, d, "first")
    outcome = wh.ingest(_landing(spark, d), NEXT_LOAD)
    wh.run(NEXT_LOAD)
    files_loaded = outcome.agg(F.count_if(F.col("status") == "loaded").cast("bigint").alias("files_loaded"))
    sales_rows = wh.clean_table(SALES).agg(F.count(F.lit(1)).cast("bigint").alias("sales_clean_rows"))
    customer_rows = wh.clean_table(CUSTOMERS).agg(F.count(F.lit(1)).cast("bigint").alias("customers_clean_rows"))
    total = wh.mart().agg(F.count(F.lit(1)).cast("bigint").alias("total_count"))
    return _one_row(spark, files_loaded, sales_rows, customer_rows, total)


def _one_row(spark, *single_row_frames: DataFrame) -> DataFrame:
    """Side-by-side columns of one-row aggregates (each a tiny driver-side value)."""
    values, fields = [], []
    for df in single_row_frames:
        row = df.first()
        for f in df.schema.fields:
            values.append(row[f.name])
            fields.append(f"{f.name} {f.dataType.simpleString()}")
    return spark.createDataFrame([tuple(values)], ", ".join(fields))


def etl_weekly_run(spark: SparkSession, d: str) -> DataFrame:
    """The next weekly run on top of the rebuilt state: load, merge both tables, upsert the mart."""
    wh = _rebuilt(spark, d, "weekly")
    wh.ingest(_landing(spark, d), NEXT_LOAD)
    return wh.run(NEXT_LOAD)


def recent_operations(spark: SparkSession, d: str) -> DataFrame:
    """The ten most recent table operations, from the warehouse's commit record."""
    wh = _rebuilt(spark, d, "ops")
    commits = wh.store.commits().where(~F.col("operation").isin("expire", MERGED))
    order = [F.col("commit_time").desc(), F.col("table_name").asc(), F.col("operation").asc()]
    return reports.top_k(commits.select("table_name", "commit_time", "operation", "rows_written"), order, TOP_K)


# -- upkeep ------------------------------------------------------------------
def back_out_delivery(spark: SparkSession, d: str) -> DataFrame:
    """Mart rows that change once a bad sales delivery is taken out and all is rebuilt.

    A sale's mart row follows from its own raw rows and the customers, so only the
    sales that the delivery carried can differ and are compared.
    """
    configure(spark)
    raw_s, raw_c = _raw(spark, d)
    wh = Warehouse(spark, fresh_workspace(spark, "backed-out"))
    remaining = f"{fresh_workspace(spark, 'remaining')}/raw_sales"
    raw_s.where(F.col("file_name") != BAD_DELIVERY).write.parquet(remaining)
    wh.adopt(spark.read.schema(SALES.raw_schema).parquet(remaining), raw_c).rebuild()
    carried = raw_s.where(F.col("file_name") == BAD_DELIVERY).select("sale_id").distinct()
    before, after = (rows.join(carried, "sale_id", "left_semi") for rows in (raw_s, wh.change_log(MART_TABLE)))
    return upkeep.mart_differences(Replay(before, raw_c).mart(), history.mart_state(after))


def set_up_warehouse(spark: SparkSession, d: str) -> DataFrame:
    """Rows of every table before and after a warehouse in use is set up anew."""
    wh = _rebuilt(spark, d, "set-up")
    wh.store.attach_base(ROLES_TABLE, read_table(spark, d, ROLES_TABLE))
    return wh.set_up(NEXT_LOAD)


def backfill_full_price_sales(spark: SparkSession, d: str) -> DataFrame:
    """Sales without a discount, which cleaning leaves out, added to sales_clean."""
    return upkeep.insert_full_price_sales(_rebuilt(spark, d, "backfill"), read_table(spark, d, "raw_sales"), NEXT_LOAD)


def merge_run_statistics(spark: SparkSession, d: str) -> DataFrame:
    """What each weekly run's merges inserted, updated and kept, as stored with the runs."""
    return upkeep.record_statistics(_rebuilt(spark, d, "statistics"))


def stage_listing_history(spark: SparkSession, d: str) -> DataFrame:
    """Every copy that the weekly stage runs staged, and which run's copy it replaced."""
    configure(spark)
    return upkeep.stage_snapshots(read_table(spark, d, "landing_snapshots"), f"{fresh_workspace(spark, 'stage')}/stage")


def rebuild_from_folder_archive(spark: SparkSession, d: str) -> DataFrame:
    """The whole warehouse rebuilt from archived landing folders, with what each run did."""
    configure(spark)
    wh = Warehouse(spark, fresh_workspace(spark, "archive"))
    return upkeep.rebuild_from_archive(wh, read_table(spark, d, "landing_snapshots"))


def reconcile_load_log(spark: SparkSession, d: str) -> DataFrame:
    """Files that the load log and the raw tables disagree on, among all files."""
    return upkeep.reconcile_loads([*_raw(spark, d)], read_table(spark, d, "file_load_log"))


def repair_mart_regions(spark: SparkSession, d: str) -> DataFrame:
    """Mart regions that were mis-typed and now equal one that roles may see."""
    return upkeep.repair_regions(_rebuilt(spark, d, "repair"), read_table(spark, d, ROLES_TABLE), NEXT_LOAD)


def erase_customers(spark: SparkSession, d: str) -> DataFrame:
    """Rows that leave the customer and mart tables, as of every run, when customers are erased."""
    configure(spark)
    sales, customers = _raw(spark, d)
    wh = Warehouse(spark, fresh_workspace(spark, "erasure")).adopt(raw_sales=sales)
    # The warehouse can only erase from files of its own.
    wh.store.write_commits(CUSTOMERS.raw_table, customers, "load_time", "append", _run_times(spark, d), cluster_by=CUSTOMERS.key)
    wh.rebuild()
    return upkeep.erase_customers(wh, ERASED_CUSTOMERS)


# -- figures per load --------------------------------------------------------
def _run_times(spark: SparkSession, d: str) -> list[_dt.datetime]:
    """Times of the weekly runs (metadata, one per run)."""
    return sorted(r.commit_time for r in history.run_times(*_raw(spark, d)).collect())


def delivery_profile(spark: SparkSession, d: str) -> DataFrame:
    """Nulls, distinct values and new values of every column in each load."""
    sales, customers = _raw(spark, d)
    return profile.profile_loads(sales, SALES).unionByName(profile.profile_loads(customers, CUSTOMERS))


def revenue_restatements(spark: SparkSession, d: str) -> DataFrame:
    """How every weekly run changed each month's revenue: new sales and corrections."""
    log = _replayed(spark, d).change_log(SALES)
    return upkeep.record_revenue(_warehouse(spark, d, "revenue"), log, _run_times(spark, d))


def stream_daily_revenue(spark: SparkSession, d: str) -> DataFrame:
    """Revenue per region and day, kept by a stream that reads the raw sales in batches of files."""
    configure(spark)
    folder = fresh_workspace(spark, "daily-revenue")
    # Only as a pattern may the path of a stream name a single file.
    raw = spark.readStream.schema(SALES.raw_schema).option("maxBytesPerTrigger", REVENUE_BATCH).parquet(f"{d.rstrip('/')}/{SALES.raw_table}.parque[t]")
    start_revenue(raw, folder).awaitTermination()
    return revenue(spark, folder)


def mart_with_customer_at_sale(spark: SparkSession, d: str) -> DataFrame:
    """Every clean sale with its customer's name and country on the day of the sale."""
    configure(spark)
    sales, customers = _raw(spark, d)
    return history.join_customers_at_sale(clean.clean_sales(sales), customers)


def sync_role_extracts(spark: SparkSession, d: str) -> DataFrame:
    """What every weekly run adds, changes or removes in each role's copy of the mart."""
    return upkeep.sync_extracts(_warehouse(spark, d, "extracts"), mart_change_log(spark, d), read_table(spark, d, ROLES_TABLE), _run_times(spark, d))
