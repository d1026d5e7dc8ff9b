"""Keyed upsert: insert new keys, replace matched rows when a guard holds.

Nothing is ever deleted. A matched row is replaced as a *whole* row (never
column by column), so an update can set a column to null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.constraints import check_not_null, check_unique_key

ACTIONS = ("insert", "update", "keep")

Guard = Callable[[Column, Column], Column]


def newer_version(version: str) -> Guard:
    """Update only when the source version is strictly newer (false on nulls)."""
    return lambda s, t: F.coalesce(s[version] > t[version], F.lit(False))


def always(_s: Column, _t: Column) -> Column:
    return F.lit(True)


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: str,
    guard: Guard,
    columns: tuple[str, ...] | None = None,
    changed: bool = False,
) -> DataFrame:
    """The merged table with an ``action`` column per key.

    With ``changed``, a column of that name tells whether the row differs from
    the stored one.

    One full outer equi-join on ``key``; each side is packed into a struct so
    the chosen row is taken whole. Spark plans it as a sort-merge join with
    both sides hash-partitioned on ``key``.
    """
    cols = list(columns or source.columns)
    s = source.select(F.col(key).alias("_k"), F.struct(*cols).alias("s"))
    t = target.select(F.col(key).alias("_k"), F.struct(*cols).alias("t"))
    joined = s.join(t, "_k", "full_outer")
    action = (
        F.when(F.col("t").isNull(), F.lit("insert"))
        .when(F.col("s").isNull(), F.lit("keep"))
        .when(guard(F.col("s"), F.col("t")), F.lit("update"))
        .otherwise(F.lit("keep"))
    )
    chosen = F.when(F.col("action") == "keep", F.col("t")).otherwise(F.col("s"))
    differs = [(~chosen.eqNullSafe(F.col("t"))).alias("changed")] if changed else []
    return joined.withColumn("action", action).select(*[chosen[c].alias(c) for c in cols], "action", *differs)


def upsert_newer(stored: DataFrame, source: DataFrame, key: str, version: str) -> DataFrame:
    """The rows of ``source`` with the action of a merge that updates on newer versions only.

    ``stored(key, version)`` names what the table holds; its other columns decide
    nothing. A key that ``source`` lacks gives a row of nulls with the action ``keep``.
    """
    held = stored.select(F.col(key).alias("_k"), F.col(version).alias("_stored"))
    action = (
        F.when(F.col("_k").isNull(), F.lit("insert"))
        .when(F.coalesce(F.col(version) > F.col("_stored"), F.lit(False)), F.lit("update"))
        .otherwise(F.lit("keep"))
    )
    return source.join(held, F.col(key) == F.col("_k"), "full_outer").select(*source.columns, action.alias("action"))


def checked_upsert(
    target: DataFrame,
    source: DataFrame,
    key: str,
    guard: Guard,
    not_null: tuple[str, ...],
    table: str,
    columns: tuple[str, ...] | None = None,
    check_source_key: bool = True,
    write: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """``upsert`` that refuses a repeated source key or a NOT NULL break.

    The checks run before anything is written: only inserted and updated
    rows are tested, since kept rows are already stored. With ``write``, the merged
    rows are written to a place of their own first and tested as it returns them, so
    that they are computed once; a breach then leaves them there unused.
    """
    if check_source_key:
        check_unique_key(source, key, table)
    merged = upsert(target, source, key, guard, columns)
    if write is not None:
        merged = write(merged)
    check_not_null(merged.where(F.col("action") != "keep"), not_null, table)
    return merged


def action_counts(merged: DataFrame, merge_name: str) -> DataFrame:
    """Rows per action, all three actions present (zero counts included)."""
    spark = merged.sparkSession
    actions = spark.createDataFrame([(a,) for a in ACTIONS], "action string")
    counts = merged.groupBy("action").agg(F.count(F.lit(1)).alias("rows"))
    return actions.join(F.broadcast(counts), "action", "left").select(
        F.lit(merge_name).alias("merge_name"), "action", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )
