"""The tables as the weekly runs left them, computed without writing anything."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import ts_lit
from quayside.operators import history
from quayside.plans.pipeline import MART_TABLE, HistoryUnavailable
from quayside.schemas import CUSTOMERS, RETENTION_DAYS, SALES, Entity


@dataclass(frozen=True)
class Replay:
    """Reads over the runs up to ``upto`` (all runs if None).

    Spark plans only what a read needs, down to the columns of the raw tables.
    A row that breaks NOT NULL fails every read of the runs that include it, as
    it fails the run itself; states before that run stay readable.
    """

    raw_sales: DataFrame
    raw_customers: DataFrame
    upto: _dt.datetime | None = None

    def change_log(self, entity: Entity) -> DataFrame:
        raw = self.raw_sales if entity is SALES else self.raw_customers
        if self.upto is not None:
            raw = raw.where(F.col("load_time") <= ts_lit(self.upto))
        log = history.replay_change_log(raw, entity)
        broken = " or ".join(f"{c} is null" for c in entity.declared_not_null)
        message = F.lit(f"{entity.clean_table}: a merged row breaks NOT NULL")
        # The failing branch is part of the filter, so no read can skip it.
        return log.where(F.when(F.expr(broken), F.raise_error(message).cast("boolean")).otherwise(True))

    def clean_table(self, entity: Entity) -> DataFrame:
        return history.state_as_of(self.change_log(entity), entity)

    def mart(self) -> DataFrame:
        return history.mart_as_of(self.change_log(SALES), self.change_log(CUSTOMERS))

    def as_of(self, table: str, ts: _dt.datetime, now: _dt.datetime) -> DataFrame:
        """A clean table or the mart as it stood at ``ts`` (boundary included)."""
        if ts < now - _dt.timedelta(days=RETENTION_DAYS):
            raise HistoryUnavailable(f"{table}: {ts} is older than the {RETENTION_DAYS}-day retention before {now}")
        past = Replay(self.raw_sales, self.raw_customers, ts)
        loads = [raw.where(F.col("load_time") <= ts_lit(ts)).select("load_time") for raw in (self.raw_sales, self.raw_customers)]
        if loads[0].unionByName(loads[1]).isEmpty():
            raise HistoryUnavailable(f"{table}: {ts} is before the table's first commit")
        if table == MART_TABLE:
            return past.mart()
        return past.clean_table(SALES if table == SALES.clean_table else CUSTOMERS)
