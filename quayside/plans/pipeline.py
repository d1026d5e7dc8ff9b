"""The warehouse and its jobs: load deliveries, merge weekly, rebuild history.

Tables (all under one warehouse root, each with commit history):

* ``raw_sales``, ``raw_customers``: append-only delivered lines;
* ``file_load_log``: one row per loaded file (name, content checksum, time);
* ``sales_clean``, ``customers_clean``: change logs of the guarded upserts;
* ``sales_customers_mart``: change log of the mart upserts;
* ``load_runs``: per-file outcome of every load.

Jobs read tables unfiltered; the row policy applies to readers of the mart.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.columns import ts_lit
from quayside.operators import access, history
from quayside.operators.clean import clean_customers, clean_sales
from quayside.operators.merge import ACTIONS, action_counts, always, upsert, upsert_newer
from quayside.schemas import (
    CUSTOMERS,
    DEFAULTS,
    FILE_LOAD_LOG,
    MART,
    MART_COLUMNS,
    RETENTION_DAYS,
    ROLE_REGION_MAP,
    ROLE_REGIONS,
    SALES,
    Entity,
)
from quayside.session import written
from quayside.sources import landing
from quayside.sources.store import Store

MART_TABLE = "sales_customers_mart"
LOG_TABLE = "file_load_log"
RUNS_TABLE = "load_runs"
ROLES_TABLE = "role_region_map"
STATISTICS_TABLE = "merge_statistics"

LOAD_RUNS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_appended", T.LongType()),
        T.StructField("checksum", T.StringType()),
        T.StructField("load_time", T.TimestampNTZType()),
    ]
)

STATISTICS = T.StructType(
    [T.StructField("run_time", T.TimestampNTZType()), T.StructField("merge_name", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ("rows_inserted", "rows_updated", "rows_kept", "total_count")]
)


class HistoryUnavailable(RuntimeError):
    """A point-in-time read asked for a time outside the kept history."""


def _change_schema(fields: list[T.StructField]) -> T.StructType:
    return T.StructType(
        [T.StructField("commit_time", T.TimestampNTZType()), T.StructField("action", T.StringType())] + fields
    )


CHANGE_SCHEMAS = {
    SALES.clean_table: _change_schema(SALES.source.fields),
    CUSTOMERS.clean_table: _change_schema(CUSTOMERS.source.fields),
    MART_TABLE: _change_schema(MART.fields),
}

TABLES = {
    SALES.raw_table: SALES.raw_schema,
    CUSTOMERS.raw_table: CUSTOMERS.raw_schema,
    **CHANGE_SCHEMAS,
    LOG_TABLE: FILE_LOAD_LOG,
    ROLES_TABLE: ROLE_REGION_MAP,
}


def _clean(raw: DataFrame, entity: Entity) -> DataFrame:
    return clean_sales(raw) if entity is SALES else clean_customers(raw)


@dataclass
class Warehouse:
    """All tables of one deployment, rooted at a shared folder."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        self.store = Store(self.spark, self.root)

    # -- set-up ----------------------------------------------------------
    def adopt(self, raw_sales: DataFrame | None = None, raw_customers: DataFrame | None = None, load_log: DataFrame | None = None) -> "Warehouse":
        """Take over already delivered raw rows and load-log rows as read-only bases."""
        for table, df in ((SALES.raw_table, raw_sales), (CUSTOMERS.raw_table, raw_customers), (LOG_TABLE, load_log)):
            if df is not None:
                self.store.attach_base(table, df)
        return self

    def set_up(self, now: _dt.datetime) -> DataFrame:
        """Start over: empty all tables but the load log, and seed the role map.

        Also defines the secure view over the mart. Returns each table's rows
        before and after.
        """
        before = {table: self.current(table).count() for table in TABLES}
        for table, schema in TABLES.items():
            if table != LOG_TABLE:
                self.store.bases.pop(table, None)
                self.store.expire_before(table, self.store.next_time(table, now), self.spark.createDataFrame([], schema))
        self.insert(ROLES_TABLE, self.spark.createDataFrame(ROLE_REGIONS, ROLE_REGION_MAP), now)
        access.create_secure_view(self.spark, self.mart(), self.current(ROLES_TABLE))
        rows = [(table, n, self.current(table).count()) for table, n in before.items()]
        return self.spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")

    def insert(self, table: str, rows: DataFrame, now: _dt.datetime, action: str = "insert") -> DataFrame:
        """Append ``rows`` to a table and return them as stored.

        Columns that ``rows`` lacks take their declared default, or null; an
        explicit null stays.
        """
        now = self.store.next_time(table, now)
        if table in CHANGE_SCHEMAS:
            rows = rows.withColumns({"commit_time": ts_lit(now), "action": F.lit(action)})
        defaults = DEFAULTS.get(table, {})
        columns = [(F.col(f.name) if f.name in rows.columns else F.expr(defaults.get(f.name, "null"))).cast(f.dataType).alias(f.name) for f in TABLES[table]]
        got = self.store.write_commit(table, rows.select(*columns), now, action)
        return self.store.read_commit(table, TABLES[table], now, got["attempt"])

    # -- reads -----------------------------------------------------------
    def current(self, table: str) -> DataFrame:
        """The present rows of any table."""
        clean = {e.clean_table: e for e in (SALES, CUSTOMERS)}
        if table in clean:
            return self.clean_table(clean[table])
        return self.mart() if table == MART_TABLE else self.store.read(table, TABLES[table])

    def raw(self, entity: Entity, as_of: _dt.datetime | None = None) -> DataFrame:
        return self.store.read(entity.raw_table, entity.raw_schema, as_of)

    def load_log(self) -> DataFrame:
        return self.store.read(LOG_TABLE, FILE_LOAD_LOG)

    def change_log(self, table: str, as_of: _dt.datetime | None = None) -> DataFrame:
        return self.store.read(table, CHANGE_SCHEMAS[table], as_of)

    def clean_table(self, entity: Entity, as_of: _dt.datetime | None = None) -> DataFrame:
        return history.state_as_of(self.change_log(entity.clean_table, as_of), entity)

    def mart(self, as_of: _dt.datetime | None = None) -> DataFrame:
        return history.mart_state(self.change_log(MART_TABLE, as_of))

    def runs(self) -> list[_dt.datetime]:
        """Commit times of the merge runs so far (metadata, one per run)."""
        return sorted({t for t, op, _ in self.store.commit_list(SALES.clean_table) if op in ("merge", "rebuild")})

    def check_readable(self, table: str, ts: _dt.datetime, now: _dt.datetime) -> None:
        """Raise HistoryUnavailable unless ``ts`` lies in the table's kept history."""
        if ts < now - _dt.timedelta(days=RETENTION_DAYS):
            raise HistoryUnavailable(f"{table}: {ts} is older than the {RETENTION_DAYS}-day retention before {now}")
        entries = self.store.commit_list(table)
        first = min((t for t, op, _ in entries if op != "expire"), default=None)
        if first is None or ts < first:
            raise HistoryUnavailable(f"{table}: {ts} is before the table's first commit")

    def as_of(self, table: str, ts: _dt.datetime, now: _dt.datetime) -> DataFrame:
        """A clean table or the mart as it stood at ``ts`` (boundary included)."""
        self.check_readable(table, ts, now)
        if table == MART_TABLE:
            return self.mart(ts)
        entity = SALES if table == SALES.clean_table else CUSTOMERS
        return self.clean_table(entity, ts)

    # -- loading ---------------------------------------------------------
    def ingest(
        self,
        listing: DataFrame,
        load_time: _dt.datetime,
        folder: str = "landing",
        operation: str = "append",
        once: bool = False,
    ) -> DataFrame:
        """Load every new, valid delivery file of ``listing`` and log it.

        Discover → route → skip loaded (same name and checksum) → validate
        (a file with any bad line is rejected whole) → append each target's
        lines as one raw commit → log the appended files, after their rows.
        Returns one row per discovered file: file_name, target, status
        (``loaded``, ``rejected``, ``already_loaded``, ``unrouted``),
        rows_appended. The outcome is stored in ``load_runs`` at ``load_time``.

        All of a load's commits are recorded in one append, so a load that
        fails midway leaves nothing visible. With ``once``, ``operation``
        names this load uniquely (a stream batch); if it is already recorded
        the load is not repeated and its recorded outcome is returned.
        """
        t = ts_lit(load_time)
        if once:
            for _, op, _ in self.store.commit_list(RUNS_TABLE):
                if op == operation:
                    return self._load_outcome(load_time, operation)
        routed = landing.route(landing.discover(listing, folder))
        pending = landing.skip_loaded(routed, self.load_log()).select("file_name", "target", "checksum").checkpoint()
        parsed = landing.parse_once(routed.join(pending, "file_name", "left_semi"))
        checked = landing.validate(pending, parsed).checkpoint()
        accepted = pending.join(checked.where("accepted"), "file_name", "left_semi")
        entries = []
        for entity in (SALES, CUSTOMERS):
            rows = landing.delivered_rows(parsed, accepted, entity.raw_table, t)
            entries.append(self.store.write_commit(entity.raw_table, rows, load_time, operation, record=False)["entry"])
        entries.append(self.store.write_commit(LOG_TABLE, landing.log_rows(accepted, t), load_time, operation, record=False)["entry"])
        outcome = (
            routed.select("file_name", "target")
            .join(pending.select("file_name", "checksum"), "file_name", "left")
            .join(checked.select("file_name", "data_lines", "accepted"), "file_name", "left")
            .select(
                "file_name",
                "target",
                F.when(F.col("target").isNull(), F.lit("unrouted"))
                .when(F.col("checksum").isNull(), F.lit("already_loaded"))
                .when(F.col("accepted"), F.lit("loaded"))
                .otherwise(F.lit("rejected"))
                .alias("status"),
                F.when(F.col("accepted"), F.col("data_lines")).otherwise(F.lit(0)).cast("bigint").alias("rows_appended"),
                "checksum",
                t.alias("load_time"),
            )
        )
        got = self.store.write_commit(RUNS_TABLE, outcome, load_time, operation, record=False)
        # Raw rows, log rows and the outcome become visible together.
        self.store.record_all(entries + [got["entry"]])
        return self.store.read_commit(RUNS_TABLE, LOAD_RUNS, load_time, got["attempt"]).select(
            "file_name", "target", "status", "rows_appended"
        )

    def _load_outcome(self, load_time: _dt.datetime, operation: str) -> DataFrame:
        """The recorded outcome of an earlier load named ``operation``."""
        for t, op, attempt in self.store.commit_list(RUNS_TABLE):
            if op == operation:
                return self.store.read_commit(RUNS_TABLE, LOAD_RUNS, t, attempt).select(
                    "file_name", "target", "status", "rows_appended"
                )
        raise KeyError(operation)

    # -- merging ---------------------------------------------------------
    def merge_entity(self, entity: Entity, run_time: _dt.datetime, loaded_upto: _dt.datetime | None = None) -> dict[str, int]:
        """One guarded upsert of clean(raw loaded so far) into the clean table.

        Only inserted and updated rows are appended, as the run's commit.
        NOT NULL is checked on exactly those rows while they are written; a
        breach leaves the table unchanged. ``loaded_upto`` is the newest load
        to merge, by default the run's own time. Returns the action counts.
        """
        upto = loaded_upto or run_time
        source = _clean(self.raw(entity).where(F.col("load_time") <= ts_lit(upto)), entity)
        run_time = self.store.next_time(entity.clean_table, run_time)
        stored = history.stored_versions(self.change_log(entity.clean_table), entity)
        merged = upsert_newer(stored, source, entity.key, entity.version)
        new = F.col("action") != "keep"
        got = self.store.write_commit(
            entity.clean_table,
            merged.select(ts_lit(run_time).alias("commit_time"), "action", *entity.columns),
            run_time,
            "merge",
            checks={f"null_{c}": F.count_if(new & F.col(c).isNull()) for c in entity.declared_not_null},
            metrics=_action_metrics(),
            where=new,
            merged=self.store.sources(entity.raw_table, upto),
        )
        return {a: got[a] for a in ("insert", "update", "keep")}

    def merge_mart(self, run_time: _dt.datetime) -> DataFrame:
        """Upsert the join of the clean tables into the mart; returns merged rows with action.

        Every sale present in the join is overwritten (``update``), new ones
        inserted, none deleted. Only rows that differ (null-safe) from the
        stored ones are appended as the run's commit.
        """
        run_time = self.store.next_time(MART_TABLE, run_time)
        source = history.join_sales_customers(
            *(history.state_as_of(self.change_log(e.clean_table), e, columns=history.MART_SOURCES[e]) for e in (SALES, CUSTOMERS))
        )
        merged = written(upsert(self.mart(), source, "sale_id", always, MART_COLUMNS, changed=True), "merged-mart")
        changed = merged.where("changed").select(ts_lit(run_time).alias("commit_time"), "action", *MART_COLUMNS)
        self.store.write_commit(MART_TABLE, changed, run_time, "merge", merged=self.clean_commits())
        return merged.drop("changed")

    def clean_commits(self) -> set[str]:
        """Names of all commits of both clean tables, which a mart merge takes in."""
        return set().union(*(self.store.sources(e.clean_table, _dt.datetime.max) for e in (SALES, CUSTOMERS)))

    def run(self, run_time: _dt.datetime, loaded_upto: _dt.datetime | None = None) -> DataFrame:
        """One weekly merge run: sales, then customers, then the mart.

        Returns the mart after the run with this run's action per sale. What
        each merge did is kept in ``statistics``.
        """
        counts = {e.clean_table: self.merge_entity(e, run_time, loaded_upto) for e in (SALES, CUSTOMERS)}
        mart = self.merge_mart(run_time)
        counts[MART_TABLE] = {r.action: r["count"] for r in mart.groupBy("action").count().collect()}
        rows = [(run_time, name, *(c.get(a, 0) for a in ACTIONS), sum(c.values())) for name, c in counts.items()]
        self.store.write_commit(STATISTICS_TABLE, self.spark.createDataFrame(rows, STATISTICS), self.store.next_time(STATISTICS_TABLE, run_time), "statistics")
        return mart

    def statistics(self) -> DataFrame:
        """Rows that each merge of each run inserted, updated and kept, and their total."""
        return self.store.read(STATISTICS_TABLE, STATISTICS)

    def rebuild(self) -> None:
        """Rebuild the clean tables and the mart as the weekly runs left them.

        One run per distinct load time of the raw tables. The change logs of
        all runs are derived in one pass each (see ``history``) and written as
        one commit per run, instead of rescanning the raw tables once per run.
        As in a weekly merge, a written row that breaks NOT NULL fails the
        rebuild and leaves the tables unrecorded.
        """
        raw_s, raw_c = self.raw(SALES), self.raw(CUSTOMERS)
        times = [r.commit_time for r in history.run_times(raw_s, raw_c).orderBy("commit_time").collect()]
        sales_log = history.replay_change_log(raw_s, SALES)
        customers_log = history.replay_change_log(raw_c, CUSTOMERS)
        for entity, log in ((SALES, sales_log), (CUSTOMERS, customers_log)):
            checks = {f"null_{c}": F.count_if(F.col(c).isNull()) for c in entity.declared_not_null}
            self.store.write_commits(entity.clean_table, log, "commit_time", "rebuild", times, checks=checks, dealt=True, merged=self.store.sources(entity.raw_table, _dt.datetime.max))
        mart_log = history.mart_change_log(self.change_log(SALES.clean_table), self.change_log(CUSTOMERS.clean_table))
        self.store.write_commits(MART_TABLE, mart_log, "commit_time", "rebuild", times, dealt=True, merged=self.clean_commits())


def _action_metrics() -> dict:
    return {a: F.count_if(F.col("action") == a) for a in ("insert", "update", "keep")}


def mart_action_counts(merged_mart: DataFrame) -> DataFrame:
    return action_counts(merged_mart, MART_TABLE)
