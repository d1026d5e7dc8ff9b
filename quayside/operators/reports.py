"""Ordered looks at tables: top-k with a rank, and whole-table positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int = 10, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with ``rank`` 1..k.

    Sort-plus-limit plans as a per-task top-k merged once
    (``TakeOrderedAndProject``); the rank is numbered over those k rows only.
    """
    head = df.orderBy(*order).limit(k)
    ranked = head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_col, *df.columns)


def positions(df: DataFrame, order: list[Column], position_col: str = "position", partitions: int | None = None) -> DataFrame:
    """Number every row 1..n in ``order`` without gathering the table in one task.

    The rows are range-partitioned on the order, numbered within each
    partition, and shifted by the row counts of the partitions before it
    (one small row per partition).
    """
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("_part", F.spark_partition_id())
    within = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    numbered = ordered.withColumn("_pos", within)
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .select((F.coalesce("_offset", F.lit(0)) + F.col("_pos")).cast("bigint").alias(position_col), *df.columns)
    )


def count_rows(df: DataFrame, label: str, label_col: str = "layer", count_col: str = "row_count") -> DataFrame:
    """One row: ``label`` and the row count of ``df`` (partial counts per task)."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(count_col)).select(F.lit(label).alias(label_col), count_col)
