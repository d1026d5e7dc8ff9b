"""Change logs and point-in-time reads of the clean tables and the mart.

A clean table's history is its change log: one row per run and key that the
run's guarded merge inserted or updated, stamped with the run's time
(``commit_time``). The table at time ``ts`` is the latest change per key with
``commit_time <= ts``.

The weekly runs each merge ``clean(raw rows loaded so far)`` into the table,
updating only on a strictly newer version. Because the set of loaded rows
only grows, every run's source winner is the best of the previous winner and
the best row of the newly loaded batch, and the guard's outcome follows from
running maxima. So the whole change log of all runs is derived in one pass:

* per (key, load) keep the best valid row, after dealing the rows by key once;
* per key, ordered by load (at most one row per load, so each window group
  is bounded by the number of loads, however hot the key):
  - the first load inserts its best row;
  - a later load updates when its newest version is strictly greater than
    every version loaded before, as long as no null version has arrived yet
    (a stored or winning null version makes the guard false for good).

``replay_change_log`` gives exactly what running the merges load by load
would write; the tests check this against the step-by-step merges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.columns import FAR_FUTURE, newest_first_key, ranked_version, ts_lit
from quayside.operators.clean import clamp_negative, newest, valid_rows
from quayside.schemas import CUSTOMERS, MART_COLUMNS, SALES, Entity

COMMIT = "commit_time"
#: Action of a mart row that only says that the sale's row of that time was erased.
ERASED = "erase"


def replay_change_log(raw: DataFrame, entity: Entity, load_col: str = "load_time") -> DataFrame:
    """Every row version the load-by-load guarded merges insert or update.

    Columns: commit_time, action, then the entity's source columns (sales
    amounts clamped at zero, as cleaning writes them).
    """
    key, v = entity.key, entity.version
    valid = valid_rows(raw, entity).where(F.col(key).isNotNull()).select(load_col, *entity.columns)
    # Dealt by key once, the rows need no further shuffle for the steps below.
    per_load = (
        valid.repartition(key)
        .groupBy(key, load_col)
        .agg(newest(entity).alias("_w"))
        .select(key, F.col(load_col).alias(COMMIT), F.col("_w.p")[v].alias(v), *ranked_version("_w.k", entity.tie_break))
    )
    by_key = Window.partitionBy(key)
    before = Window.partitionBy(key).orderBy(COMMIT).rowsBetween(Window.unboundedPreceding, -1)
    first_load = F.min(COMMIT).over(by_key)
    first_null_load = F.min(F.when(F.col(v).isNull(), F.col(COMMIT))).over(by_key)
    newest_before = F.max(v).over(before)
    flagged = per_load.select(
        "*",
        first_load.alias("_first"),
        first_null_load.alias("_first_null"),
        newest_before.alias("_prev_max"),
    )
    action = (
        F.when(F.col(COMMIT) == F.col("_first"), F.lit("insert"))
        .when(
            (F.col("_first_null").isNull() | (F.col(COMMIT) < F.col("_first_null")))
            & (F.col(v) > F.col("_prev_max")),
            F.lit("update"),
        )
    )
    log = flagged.withColumn("action", action).where(F.col("action").isNotNull())
    log = log.select(COMMIT, "action", *entity.columns)
    return clamp_negative(log, "amount") if entity is SALES else log


def rows_per_run(log: DataFrame, key: str, times: list, counted: Column) -> DataFrame:
    """How many ``counted`` rows the table of a change log held after each run: run_time, rows.

    A row counts from its commit until the next change of its key. Only the sums per
    commit are ordered by time, a few rows per run.
    """
    until = F.lead(COMMIT).over(Window.partitionBy(key).orderBy(COMMIT))
    spans = log.withColumn("_until", until).where((F.col("action") != ERASED) & counted)
    steps = F.array(F.struct(F.col(COMMIT).alias("t"), F.lit(1).alias("n")), F.struct(F.col("_until").alias("t"), F.lit(-1).alias("n")))
    return running_rows(spans.select(F.inline(steps)).where("t is not null"), times)


def running_rows(steps: DataFrame, times: list) -> DataFrame:
    """Running total at each of ``times`` of the changes ``steps(t, n)``: run_time, rows."""
    sums = steps.groupBy("t").agg(F.sum("n").alias("n"))
    runs = steps.sparkSession.createDataFrame([(t,) for t in times], "run_time timestamp_ntz")
    reached = runs.join(F.broadcast(sums), F.col("t") <= F.col("run_time"), "left")
    return reached.groupBy("run_time").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"))


def state_as_of(change_log: DataFrame, entity: Entity, ts=None, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The table as it stood at ``ts`` (all of history when ``ts`` is None).

    Latest change per key among commits at or before ``ts``, as a grouped
    ``max_by`` (combined map-side); source columns only. With ``columns``, the
    others are neither read nor shuffled.
    """
    log = change_log if ts is None else change_log.where(F.col(COMMIT) <= _as_ts(ts))
    payload = [c for c in columns or entity.columns if c != entity.key]
    latest = log.groupBy(entity.key).agg(F.max_by(F.struct(*payload), F.col(COMMIT)).alias("_r"))
    return latest.select(entity.key, *[F.col("_r")[c].alias(c) for c in payload])


def stored_versions(change_log: DataFrame, entity: Entity) -> DataFrame:
    """Each key of the table with its version, which is all that a guarded merge compares."""
    return change_log.groupBy(entity.key).agg(F.max_by(entity.version, COMMIT).alias(entity.version))


def mart_state(mart_log: DataFrame) -> DataFrame:
    """The mart after all changes in ``mart_log``; a sale whose last row was erased has none."""
    latest = mart_log.groupBy("sale_id").agg(F.max_by(F.struct("action", *MART_COLUMNS[1:]), F.col(COMMIT)).alias("_m"))
    return latest.where(F.col("_m.action") != ERASED).select("sale_id", *[F.col("_m")[c].alias(c) for c in MART_COLUMNS[1:]])


def expire(change_log: DataFrame, entity: Entity, horizon) -> DataFrame:
    """Change-log rows still needed once history before ``horizon`` expires.

    Keeps every row after the horizon and, per key, the single latest row at
    or before it, so every state from the horizon on stays readable.
    """
    h = _as_ts(horizon)
    recent = change_log.where(F.col(COMMIT) > h)
    old = change_log.where(F.col(COMMIT) <= h)
    cols = change_log.columns
    base = old.groupBy(entity.key).agg(F.max_by(F.struct(*cols), F.col(COMMIT)).alias("_r")).select("_r.*")
    return recent.unionByName(base.select(*cols))


def as_of_lookup(probes: DataFrame, versions: DataFrame, key: str, strict: bool) -> DataFrame:
    """For each distinct (key, _t) probe, the latest version with time <= _t.

    ``versions`` has (key, _t, _v) where ``_v`` is a struct payload. With
    ``strict`` the version must be strictly before the probe time. Probes and
    versions are interleaved in one window per key ordered by time, so no
    rows are paired; each window group holds the key's distinct probe times
    and versions, both bounded by the number of runs however hot the key.
    Returns (key, _t, _v); probes with no earlier version are dropped.
    """
    p = probes.select(key, "_t").distinct()
    payload_type = versions.schema["_v"].dataType
    # At equal times a strict probe sorts before the version, an inclusive one after.
    probe_kind, version_kind = (0, 1) if strict else (1, 0)
    events = p.select(key, "_t", F.lit(probe_kind).alias("_kind"), F.lit(None).cast(payload_type).alias("_v")).unionByName(
        versions.select(key, "_t", F.lit(version_kind).alias("_kind"), "_v")
    )
    upto = Window.partitionBy(key).orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    return (
        events.withColumn("_seen", F.last("_v", ignorenulls=True).over(upto))
        .where((F.col("_kind") == probe_kind) & F.col("_seen").isNotNull())
        .select(key, "_t", F.col("_seen").alias("_v"))
    )


_CUSTOMER_PART = ("first_name", "last_name", "country")
#: The columns of the clean tables that make up the mart.
MART_SOURCES = {
    SALES: ("sale_id", "customer_id", "product_id", "region", "discount_applied"),
    CUSTOMERS: ("customer_id", *_CUSTOMER_PART),
}


def _sale_versions(sales_log: DataFrame, open_end) -> DataFrame:
    next_commit = F.lead(COMMIT).over(Window.partitionBy("sale_id").orderBy(COMMIT))
    return sales_log.select(
        "sale_id", "customer_id", "product_id", "region", "discount_applied", COMMIT,
        F.coalesce(next_commit, open_end).alias("_end"),
    )


def _customer_versions(customers_log: DataFrame) -> DataFrame:
    return customers_log.select("customer_id", F.col(COMMIT).alias("_t"), F.struct(*_CUSTOMER_PART).alias("_v"))


def _mart_row(customer: str = "_v"):
    return F.struct(
        "customer_id",
        F.col(f"{customer}.first_name").alias("first_name"),
        F.col(f"{customer}.last_name").alias("last_name"),
        "product_id",
        F.col(f"{customer}.country").alias("country"),
        "region",
        "discount_applied",
    )


def mart_as_of(sales_log: DataFrame, customers_log: DataFrame, ts=None) -> DataFrame:
    """The mart the runs' upserts leave, at ``ts`` or after the last run.

    Each run overwrites every sale in the join of the two clean tables as
    just written and never deletes, so a sale's mart row comes from the last
    run at or before ``ts`` in which it joined. A sale version is in effect
    from its commit until the sale's next commit (``_end``); it joined at the
    last run before ``_end`` if its customer existed by then, with the
    customer as it stood then (an as-of lookup strictly before ``_end``).
    """
    if ts is not None:
        cutoff = _as_ts(ts)
        sales_log = sales_log.where(F.col(COMMIT) <= cutoff)
        customers_log = customers_log.where(F.col(COMMIT) <= cutoff)
        open_end = cutoff + F.expr("INTERVAL 1 MICROSECOND")
    else:
        open_end = ts_lit(FAR_FUTURE)
    versions = _sale_versions(sales_log, open_end)
    resolved = as_of_lookup(
        versions.select("customer_id", F.col("_end").alias("_t")), _customer_versions(customers_log), "customer_id", strict=True
    ).withColumnRenamed("_t", "_end")
    joined = versions.join(resolved, ["customer_id", "_end"], "inner")
    latest = joined.groupBy("sale_id").agg(F.max_by(_mart_row(), F.col(COMMIT)).alias("_m"))
    return latest.select("sale_id", *[F.col("_m")[c].alias(c) for c in MART_COLUMNS if c != "sale_id"])


def _customer_histories(customers_log: DataFrame) -> DataFrame:
    """Per customer all states ``_states`` with the time span of each, at most one per run."""
    until = F.lead(COMMIT).over(Window.partitionBy("customer_id").orderBy(COMMIT))
    state = F.struct(F.col(COMMIT).alias("since"), "_until", *_CUSTOMER_PART)
    return customers_log.withColumn("_until", until).groupBy("customer_id").agg(F.collect_list(state).alias("_states"))


def mart_change_log(sales_log: DataFrame, customers_log: DataFrame) -> DataFrame:
    """Every mart row version the runs write that differs from the stored one.

    A sale's joined row can change at a run where the sale gets a new
    version (its customer as of that run), or where the customer of the
    version in effect gets a new version. So each sale version meets its
    customer's states, of which there is at most one per run, and gives a row
    for each that held while it was in effect. Consecutive equal rows of a sale
    (null-safe) are dropped, so only real changes are stored. Sales are shuffled
    twice: to their customers, and by sale_id for all steps that follow.
    Columns: commit_time, action, 8 mart columns.
    """
    sales = sales_log.select(*MART_SOURCES[SALES], COMMIT)
    held = F.filter("_states", lambda s: s["_until"].isNull() | (s["_until"] > F.col(COMMIT)))
    met = sales.join(_customer_histories(customers_log), "customer_id", "left").withColumn("_states", held)
    by_sale = Window.partitionBy("sale_id").orderBy(COMMIT)
    # A version without a customer still ends the one before it.
    ended = met.withColumn("_end", F.coalesce(F.lead(COMMIT).over(by_sale), ts_lit(FAR_FUTURE)))
    joined = ended.withColumn("_v", F.explode(F.filter("_states", lambda s: s["since"] < F.col("_end"))))
    rows = joined.select("sale_id", F.greatest(COMMIT, "_v.since").alias(COMMIT), _mart_row().alias("_m"))
    changed = rows.withColumn("_prev", F.lag("_m").over(by_sale)).where(F.col("_prev").isNull() | ~F.col("_m").eqNullSafe(F.col("_prev")))
    action = F.when(F.col("_prev").isNull(), F.lit("insert")).otherwise(F.lit("update"))
    return changed.select(
        COMMIT, action.alias("action"), "sale_id", *[F.col("_m")[c].alias(c) for c in MART_COLUMNS if c != "sale_id"]
    )


def join_sales_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner equi-join on customer_id into the eight mart columns.

    Each sale matches at most one clean customer. The customer side grows
    with the data, so no broadcast is forced; adaptive execution picks the
    strategy and splits the hot guest-customer partition.
    """
    s = sales.select(*MART_SOURCES[SALES])
    c = customers.select(*MART_SOURCES[CUSTOMERS])
    return s.join(c, "customer_id", "inner").select(*MART_COLUMNS)


def join_customers_at_sale(sales: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Clean sales with their customer as known on the day of the sale, or nulls.

    Of the valid versions dated on or before that day the newest counts, however
    late it was delivered; versions without a date never do. Only the best
    version per customer and day and the distinct days of sales meet, and sales
    join on customer and day, which also spreads a customer with very many sales.
    """
    part = ("first_name", "last_name", "country")
    dated = valid_rows(raw_customers, CUSTOMERS).where(F.col(CUSTOMERS.version).isNotNull())
    ranked = F.struct(newest_first_key(CUSTOMERS.version, CUSTOMERS.tie_break).alias("k"), F.struct(*part, CUSTOMERS.version).alias("p"))
    versions = dated.groupBy("customer_id", F.to_date(CUSTOMERS.version).alias("_t")).agg(F.min(ranked)["p"].alias("_v"))
    known = as_of_lookup(sales.select("customer_id", F.col("sale_date").alias("_t")), versions, "customer_id", strict=False)
    joined = sales.join(known.withColumnRenamed("_t", "sale_date"), ["customer_id", "sale_date"], "left")
    customer = {c: F.col("_v")[c] for c in part}
    return joined.select(*[customer.get(c, F.col(c)).alias(c) for c in MART_COLUMNS], "sale_date", F.col("_v")[CUSTOMERS.version].alias("customer_as_of"))


def run_times(*raw_tables: DataFrame, load_col: str = "load_time") -> DataFrame:
    """Distinct load times across the raw tables: one weekly run each."""
    out = None
    for df in raw_tables:
        t = df.select(F.col(load_col).alias(COMMIT))
        out = t if out is None else out.unionByName(t)
    return out.distinct()


def _as_ts(value):
    if isinstance(value, str) or hasattr(value, "strftime"):
        return ts_lit(value)
    return value
