"""Figures that show how deliveries and revenue change from load to load."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.columns import ts_lit
from quayside.schemas import Entity


def profile_loads(raw: DataFrame, entity: Entity) -> DataFrame:
    """Per load and source column: rows, nulls, distinct values and values never sent before.

    Values are counted per load first (combined map-side), so a value that fills
    a whole column sends one row per map task. The first load of a value is then
    found among one row per load. Rows are dealt by load before that, and
    large loads in parts, since a task that reads a whole large file would hold nearly
    all of its values at once.
    """
    as_text = raw.select("load_time", *entity.columns).hint("rebalance", F.col("load_time")).select("load_time", *[F.col(c).cast("string").alias(c) for c in entity.columns])
    values = as_text.unpivot("load_time", [*entity.columns], "column_name", "value")
    counted = values.groupBy("column_name", "value", "load_time").agg(F.count("*").alias("n"))
    first_load = F.min("load_time").over(Window.partitionBy("column_name", "value"))
    return (
        counted.withColumn("unseen", first_load == F.col("load_time"))
        .groupBy("load_time", "column_name")
        .agg(
            F.sum("n").alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_rows"),
            F.count("value").alias("distinct_values"),
            F.count_if(F.col("value").isNotNull() & F.col("unseen")).alias("unseen_values"),
        )
        .select(F.lit(entity.raw_table).alias("table_name"), "*")
    )


def monthly_revenue(sales_log: DataFrame, runs: list[_dt.datetime]) -> DataFrame:
    """Each month's revenue after every run, with what new sales and corrections added.

    A new version of a sale takes the earlier one out of its month. ``runs`` are
    the times of all runs; a month has a row for each run from its first sale on,
    for as long as it holds any.
    """
    month = F.trunc("sale_date", "month").alias("month")
    amount = F.coalesce("amount", F.lit(0)).alias("amount")
    earlier = F.lag(F.struct(month, amount)).over(Window.partitionBy("sale_id").orderBy("commit_time"))
    versions = sales_log.select("commit_time", month, amount, (F.col("action") == "insert").alias("new"), earlier.alias("earlier"))
    counted = F.struct("month", "amount", F.when(F.col("new"), F.col("amount")).otherwise(0).alias("new_amount"), F.lit(1).alias("sales"))
    replaced = F.struct("earlier.month", (-F.col("earlier.amount")).alias("amount"), F.lit(0).alias("new_amount"), F.lit(-1).alias("sales"))
    moves = versions.select("commit_time", F.inline(F.array(counted, replaced))).where("month is not null")
    sums = [F.sum(c).alias(c) for c in ("amount", "new_amount", "sales")]
    by_month = Window.partitionBy("month").orderBy("commit_time")
    states = moves.groupBy("month", "commit_time").agg(*sums).select(
        "*",
        F.sum("amount").over(by_month).alias("revenue"),
        F.sum("sales").over(by_month).alias("held"),
        F.lead("commit_time").over(by_month).alias("until"),
    )
    own = lambda t: t == F.col("commit_time")
    unchanged = lambda t: (F.col("held") > 0) & (t > F.col("commit_time")) & F.coalesce(t < F.col("until"), F.lit(True))
    times = F.filter(F.array(*map(ts_lit, runs)), lambda t: own(t) | unchanged(t))
    figure = lambda value, name: F.when(own(F.col("run_time")), value).otherwise(0).cast("decimal(20,2)").alias(name)
    return states.withColumn("run_time", F.explode(times)).select(
        "run_time",
        "month",
        F.col("revenue").cast("decimal(20,2)").alias("revenue"),
        figure(F.col("new_amount"), "new_revenue"),
        figure(F.col("amount") - F.col("new_amount"), "restated"),
    )
