"""Tables with history: append-only Parquet commits plus a commit record.

Layout under a warehouse root::

    <root>/<table>/_commit=<yyyyMMddTHHmmssSSSSSS>/_attempt=<id>/part-*.parquet
    <root>/_commits/...        one row per commit

A commit is identified by (table, commit_time). Its rows are written into a
fresh attempt folder first and the commit record, naming that attempt, is
appended last. Readers only see recorded attempts, so the leftovers of a
failed or repeated attempt are never visible, and nothing is ever rewritten.
Expired history is retired by an ``expire`` record, after which the folders
that this store wrote itself are removed. Those of earlier processes stay, as
readers may still use them; ``retired`` lists them.

``erase`` writes the commits that hold unwanted rows anew without them and names
the folders they replace, in one append, so readers see all of it or nothing.

A merge also records which commits of its source tables it has taken in
(``merged``), so that the next one can read just the others (``read_new``).

A table may have an external, read-only base (rows delivered before this
warehouse took over); its rows read as part of the table.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.columns import ts_lit

COMMITS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("commit_time", T.TimestampNTZType()),
        T.StructField("operation", T.StringType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("rows_written", T.LongType()),
    ]
)

_ARROW_COMMITS = pa.schema(
    [("table_name", pa.string()), ("commit_time", pa.timestamp("us")), ("operation", pa.string()), ("attempt", pa.string()), ("rows_written", pa.int64())]
)

#: Operation of the entries that name a commit which a table has merged.
MERGED = "merged"
#: Operation of the entries that name a commit's folder which another one replaced.
REPLACED = "replaced"
_BASE = "base up to "

_LABEL = "%Y%m%dT%H%M%S%f"
_LABEL_SQL = "yyyyMMdd'T'HHmmssSSSSSS"


def commit_label(ts: _dt.datetime) -> str:
    return ts.strftime(_LABEL)


@dataclass
class Store:
    """A warehouse root holding tables with commit history.

    A store has one writer. It reads the commit record once and then keeps
    it current itself, so table reads do not re-read the record.
    """

    spark: SparkSession
    root: str
    bases: dict[str, DataFrame] = field(default_factory=dict)
    _known: list[tuple] | None = field(default=None, init=False, repr=False)
    _written: set[str] = field(default_factory=set, init=False, repr=False)

    # -- commit record -------------------------------------------------
    def commits(self) -> DataFrame:
        """The commit record; a folder without any content becomes a new store.

        The empty record is written before any table, so a folder that holds
        tables but no record has lost it, which is an error.
        """
        if self._is_new():
            self.spark.createDataFrame([], COMMITS).coalesce(1).write.parquet(f"{self.root}/_commits")
        return self.spark.read.schema(COMMITS).parquet(f"{self.root}/_commits")

    def _is_new(self) -> bool:
        files, path = self._path(self.root)
        return not files.exists(path) or len(files.listStatus(path)) == 0

    def _record(self, rows: list[tuple]) -> None:
        self._entries()
        # From Arrow, Spark keeps so few rows in the plan and starts no job to read them.
        entries = pa.Table.from_pylist([dict(zip(COMMITS.names, row)) for row in rows], _ARROW_COMMITS)
        self.spark.createDataFrame(entries, COMMITS).coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
        self._known.extend(rows)

    def _entries(self) -> list[tuple]:
        if self._known is None:
            self._known = [tuple(r) for r in self.commits().collect()]
        return self._known

    def commit_list(self, table: str) -> list[tuple[_dt.datetime, str, str]]:
        """(commit_time, operation, attempt) of a table, oldest first.

        This is metadata, one entry per run, so it is read to the driver.
        """
        gone = set(self._replaced(table))
        rows = [(t, op, attempt) for name, t, op, attempt, _ in self._entries() if name == table and op not in (MERGED, REPLACED)]
        return sorted((r for r in rows if (r[0], r[2]) not in gone), key=lambda r: (r[0], r[1]))

    def _replaced(self, table: str) -> list[tuple[_dt.datetime, str]]:
        return [(t, attempt) for name, t, op, attempt, _ in self._entries() if name == table and op == REPLACED]

    def next_time(self, table: str, wanted: _dt.datetime) -> _dt.datetime:
        """``wanted``, or just after the table's last commit if that is not earlier.

        The newest commit decides a table's current rows, so a merge that runs
        with an old clock must not be ordered before what it has merged into.
        """
        last = max((t for t, _, _ in self.commit_list(table)), default=None)
        return wanted if last is None or wanted > last else last + _dt.timedelta(microseconds=1)

    def merged(self, table: str) -> set[str]:
        """Source commits that the table's merges took in since its history last expired."""
        entries = [(t, op, source) for name, t, op, source, _ in self._entries() if name == table]
        expired = max((t for t, op, _ in entries if op == "expire"), default=_dt.datetime.min)
        return {source for t, op, source in entries if op == MERGED and t > expired}

    def sources(self, table: str, upto: _dt.datetime) -> set[str]:
        """Names of the table's commits up to ``upto`` and of its base, for ``merged``."""
        base = {_BASE + commit_label(upto)} if table in self.bases else set()
        return base | {attempt for _, attempt in self.visible(table, upto)}

    # -- writes --------------------------------------------------------
    def attach_base(self, table: str, df: DataFrame) -> None:
        """Register read-only rows that precede this warehouse's commits."""
        self.bases[table] = df

    def write_commit(
        self,
        table: str,
        df: DataFrame,
        commit_time: _dt.datetime,
        operation: str,
        checks: dict | None = None,
        metrics: dict | None = None,
        where=None,
        record: bool = True,
        merged: set[str] = frozenset(),
    ) -> dict:
        """Append ``df`` as the table's commit at ``commit_time``.

        ``checks`` maps names to violation counts (aggregate Columns) and
        ``metrics`` to other counts; both are observed during the write, so
        the data is computed once. If any check counts above zero the commit
        is not recorded (the table is unchanged) and ConstraintViolation is
        raised. ``where`` filters the rows to write after they are observed,
        so metrics may count rows that are not written. Returns the observed
        counts, with ``rows`` written. With ``record=False`` the commit is
        written but not recorded; the caller records it (``record_all``),
        possibly together with other commits, making them visible at once.
        ``merged`` names the source commits taken in, recorded with it.
        """
        from quayside.operators.constraints import ConstraintViolation

        self._entries()  # a new store has its record before its first table
        attempt = uuid.uuid4().hex
        obs = Observation(f"rows_{table}_{attempt[:8]}")
        exprs = [F.count(F.lit(1)).alias("rows") if where is None else F.count_if(where).alias("rows")]
        exprs += [c.alias(f"check:{n}") for n, c in (checks or {}).items()]
        exprs += [c.alias(n) for n, c in (metrics or {}).items()]
        observed = df.observe(obs, *exprs)
        if where is not None:
            observed = observed.where(where)
        observed.write.mode("append").parquet(self._folder(table, commit_time, attempt))
        self._written.add(self._folder(table, commit_time, attempt))
        got = {k: int(v or 0) for k, v in obs.get.items()}
        bad = {k[6:]: v for k, v in got.items() if k.startswith("check:") and v}
        if bad:
            raise ConstraintViolation(f"{table}: {bad}; commit at {commit_time} not recorded")
        entry = (table, commit_time, operation, attempt, got["rows"])
        if record:
            self._record([entry, *self._merges(table, commit_time, merged)])
        got["attempt"] = attempt
        got["entry"] = entry
        return got

    def _merges(self, table: str, time: _dt.datetime, sources: set[str]) -> list[tuple]:
        return [(table, time, MERGED, source, 0) for source in sorted(sources - self.merged(table))]

    def record_unchanged(self, table: str, commit_time: _dt.datetime, operation: str, merged: set[str] = frozenset()) -> None:
        """Record a commit that changes no row; nothing is written for it."""
        self._record([(table, commit_time, operation, uuid.uuid4().hex, 0), *self._merges(table, commit_time, merged)])

    def has_new(self, table: str, merged: set[str], upto: _dt.datetime) -> bool:
        """Whether ``read_new`` may find a row, as far as the commit record tells."""
        base_read = table not in self.bases or _BASE + commit_label(_dt.datetime.max) in merged
        return not base_read or any(attempt not in merged for _, attempt in self._filled(table, self.visible(table, upto)))

    def record_all(self, entries: list[tuple]) -> None:
        """Record written commits together: one append makes them all visible."""
        self._record(entries)

    def write_commits(
        self,
        table: str,
        df: DataFrame,
        time_col: str,
        operation: str,
        times: list[_dt.datetime],
        checks: dict | None = None,
        cluster_by: str | None = None,
        merged: set[str] = frozenset(),
        dealt: bool = False,
    ) -> None:
        """Write many commits in one job, one folder per distinct ``time_col``.

        ``times`` lists every commit time to record (one per run, a bounded
        list), including runs that changed nothing. ``checks`` are violation
        counts observed during the write, as in ``write_commit``; if any is
        above zero no commit is recorded. Rows are range-partitioned on
        (``time_col``, ``cluster_by``) first, so each task writes a few
        commit folders instead of one small file in every folder, while a
        large commit still spreads over several tasks. With ``dealt``, a shuffle
        by key has spread the rows of every commit already; each task then
        writes what it holds, and no row is shuffled again.
        """
        from quayside.operators.constraints import ConstraintViolation

        self._entries()
        attempt = uuid.uuid4().hex
        order = [F.col(time_col)] + ([F.col(cluster_by)] if cluster_by else [])
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        labelled = (df if dealt else df.repartitionByRange(parts, *order)).withColumns(
            {"_commit": F.date_format(F.col(time_col), _LABEL_SQL), "_attempt": F.lit(attempt)}
        )
        obs = None
        if checks:
            obs = Observation(f"checks_{table}_{attempt[:8]}")
            labelled = labelled.observe(obs, *[c.alias(n) for n, c in checks.items()])
        labelled.write.mode("append").partitionBy("_commit", "_attempt").parquet(f"{self.root}/{table}")
        self._written.update(self._folder(table, t, attempt) for t in times)
        if obs is not None:
            bad = {k: int(v) for k, v in obs.get.items() if v}
            if bad:
                raise ConstraintViolation(f"{table}: {bad}; {len(times)} commits not recorded")
        stored = self.spark.read.schema("_commit string, _attempt string").parquet(f"{self.root}/{table}")
        counts = stored.where(F.col("_attempt") == attempt).groupBy("_commit").count()
        rows = {r["_commit"]: r["count"] for r in counts.collect()}
        entries = [(table, t, operation, attempt, rows.get(commit_label(t), 0)) for t in times]
        self._record(entries + (self._merges(table, max(times), merged) if times else []))

    def expire_before(self, table: str, horizon: _dt.datetime, kept: DataFrame) -> int:
        """Retire history before ``horizon``, keeping the rows still needed.

        ``kept`` holds, per key, the last row at or before the horizon; it is
        written as a compaction commit at the horizon, after which older
        commits are retired by an ``expire`` record. Reads from the horizon on
        are unchanged.
        """
        rows = self.write_commit(table, kept, horizon, "compact")["rows"]
        self._record([(table, horizon, "expire", None, None)])
        self._remove_retired(table)
        return rows

    def erase(self, table: str, schema: T.StructType, unwanted: Column, left: dict[str, Column] | None = None) -> None:
        """Take the ``unwanted`` rows out of the table and of every state that can be read.

        Only commits that hold such a row are written anew, all in one job. With
        ``left``, a row's place is kept: its columns take the values given there, and
        all others become null. Commit times, and what
        other tables have merged, stay as they are. Rows of a read-only base can't be
        erased. Folders that an earlier process wrote stay until the operator removes
        those that ``retired`` lists.
        """
        if table in self.bases:
            raise ValueError(f"{table} has rows that this warehouse does not own; erase them at their source")
        operations = {(t, attempt): op for t, op, attempt in self.commit_list(table)}
        folders = {(commit_label(t), a): (t, a) for t, a in self._filled(table, self.visible(table))}
        if not folders:
            return
        unwanted = F.coalesce(unwanted, F.lit(False))
        held = self._with_folders(table, schema, folders.values()).where(unwanted).select("_commit", "_attempt").distinct().collect()
        old = [folders[r["_commit"], r["_attempt"]] for r in held]
        if not old:
            return
        suffix = f"-{uuid.uuid4().hex[:8]}"
        kept = self._with_folders(table, schema, old)
        if left is None:
            kept = kept.where(~unwanted)
        else:
            places = {f.name: F.when(unwanted, left.get(f.name, F.lit(None))).otherwise(F.col(f.name)).cast(f.dataType) for f in schema}
            kept = kept.select(*[c.alias(n) for n, c in places.items()], "_commit", "_attempt")
        kept = kept.withColumn("_attempt", F.concat("_attempt", F.lit(suffix)))
        kept.write.mode("append").partitionBy("_commit", "_attempt").parquet(f"{self.root}/{table}")
        self._written.update(self._folder(table, t, a + suffix) for t, a in old)
        stored = self.spark.read.schema("_commit string, _attempt string").parquet(f"{self.root}/{table}")
        counts = {(r["_commit"], r["_attempt"]): r["count"] for r in stored.where(F.col("_attempt").endswith(suffix)).groupBy("_commit", "_attempt").count().collect()}
        entries = []
        for t, a in old:
            entries.append((table, t, operations[t, a], a + suffix, counts.get((commit_label(t), a + suffix), 0)))
            entries.append((table, t, REPLACED, a, 0))
            entries += [(name, at, MERGED, a + suffix, 0) for name, at, op, source, _ in self._entries() if op == MERGED and source == a]
        self._record(entries)
        self._remove_retired(table)

    def _with_folders(self, table: str, schema: T.StructType, commits) -> DataFrame:
        """Rows of some commits with the folder names they lie under."""
        named = T.StructType([*schema.fields, T.StructField("_commit", T.StringType()), T.StructField("_attempt", T.StringType())])
        return self.spark.read.schema(named).option("basePath", f"{self.root}/{table}").parquet(*[self._folder(table, t, a) for t, a in commits])

    def _remove_retired(self, table: str) -> None:
        """Remove the table's retired folders that this process wrote."""
        for folder in self.retired(table):
            if folder in self._written:
                self._path(folder)[0].delete(self._path(folder)[1], True)
                self._written.discard(folder)

    def retired(self, table: str) -> list[str]:
        """Folders of the table's expired or replaced commits that still exist."""
        visible = {*self.visible(table)}
        old = [(t, attempt) for t, op, attempt in self.commit_list(table) if op != "expire" and (t, attempt) not in visible]
        found = [self._folder(table, t, attempt) for t, attempt in old + self._replaced(table)]
        return [folder for folder in found if self._path(folder)[0].exists(self._path(folder)[1])]

    def _folder(self, table: str, commit_time: _dt.datetime, attempt: str) -> str:
        return f"{self.root}/{table}/_commit={commit_label(commit_time)}/_attempt={attempt}"

    def _path(self, name: str) -> tuple:
        """The file system and path object of a folder."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(name)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    # -- reads ---------------------------------------------------------
    def read_commit(self, table: str, schema: T.StructType, commit_time: _dt.datetime, attempt: str) -> DataFrame:
        """The rows of one recorded commit."""
        return self.spark.read.schema(schema).parquet(self._folder(table, commit_time, attempt))

    def visible(self, table: str, as_of: _dt.datetime | None = None) -> list[tuple[_dt.datetime, str]]:
        """(commit_time, attempt) of the commits a read at ``as_of`` sees."""
        entries = self.commit_list(table)
        horizon = max((t for t, op, _ in entries if op == "expire"), default=None)
        out = []
        for t, op, attempt in entries:
            if op == "expire" or (as_of is not None and t > as_of):
                continue
            if horizon is not None and (t < horizon or (t == horizon and op != "compact")):
                continue
            out.append((t, attempt))
        return out

    def read(self, table: str, schema: T.StructType, as_of: _dt.datetime | None = None) -> DataFrame:
        """Rows of every visible commit at or before ``as_of``, plus the base.

        Only the folders of those commits are opened. One that is recorded with
        rows but missing fails the read.
        """
        df = self._read_commits(table, schema, self.visible(table, as_of))
        base = self.bases.get(table)
        if base is not None:
            b = base.select(*schema.fieldNames())
            if as_of is not None and "load_time" in schema.fieldNames():
                b = b.where(F.col("load_time") <= ts_lit(as_of))
            df = b.unionByName(df)
        return df

    def read_new(self, table: str, schema: T.StructType, merged: set[str], upto: _dt.datetime) -> DataFrame:
        """Rows up to ``upto`` that came with none of the ``merged`` commits.

        Rows of the base are new if loaded after the last merge of it.
        """
        df = self._read_commits(table, schema, [c for c in self.visible(table, upto) if c[1] not in merged])
        base = self.bases.get(table)
        if base is None:
            return df
        last = max((name.removeprefix(_BASE) for name in merged if name.startswith(_BASE)), default=None)
        if last == commit_label(_dt.datetime.max):
            return df
        rows = base.select(*schema.fieldNames()).where(F.col("load_time") <= ts_lit(upto))
        if last is not None:
            rows = rows.where(F.col("load_time") > ts_lit(_dt.datetime.strptime(last, _LABEL)))
        return rows.unionByName(df)

    def _filled(self, table: str, commits: list[tuple[_dt.datetime, str]]) -> list[tuple[_dt.datetime, str]]:
        """Those of ``commits`` that were recorded with rows."""
        rows = {(t, attempt): n for name, t, op, attempt, n in self._entries() if name == table and op not in (MERGED, REPLACED)}
        return [c for c in commits if rows[c] != 0]

    def _read_commits(self, table: str, schema: T.StructType, commits: list[tuple[_dt.datetime, str]]) -> DataFrame:
        seen = [self._folder(table, t, a) for t, a in self._filled(table, commits)]
        if not seen:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*seen).select(*schema.fieldNames())
