"""Table constraints that Parquet does not enforce: NOT NULL and unique keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(RuntimeError):
    """A write would break a declared constraint; nothing was written."""


def null_counts(df: DataFrame, columns: tuple[str, ...] | list[str]) -> dict[str, int]:
    """Nulls per column, from one global aggregate (partial sums per task)."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    return {c: int(row[c]) for c in columns}


def check_not_null(df: DataFrame, columns: tuple[str, ...] | list[str], table: str) -> None:
    """Raise ConstraintViolation if any listed column holds a null."""
    bad = {c: n for c, n in null_counts(df, columns).items() if n}
    if bad:
        raise ConstraintViolation(f"{table}: NOT NULL violated by {bad}")


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values that occur more than once, with their counts."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def check_unique_key(df: DataFrame, key: str, table: str) -> None:
    """Raise ConstraintViolation if ``key`` is null or repeated in ``df``."""
    if df.where(F.col(key).isNull()).limit(1).count():
        raise ConstraintViolation(f"{table}: null {key}")
    dup = repeated_keys(df, key).limit(1).collect()
    if dup:
        raise ConstraintViolation(f"{table}: {key} {dup[0][key]} occurs {dup[0]['rows']} times")
