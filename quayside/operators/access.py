"""Region row policy over the mart.

``ACCOUNTADMIN`` sees every row. Any other role sees a row when the role map
pairs that role with the row's region, compared exactly (case, blanks and
Unicode matter). A null region is admin-only and an unmapped role sees
nothing. This filters what jobs return; it is not a security boundary,
since anyone who can read the Parquet files reads every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.schemas import ADMIN_ROLE, MART_COLUMNS

ROLE_VARIABLE = "reader_role"


def role_pairs(role_map: DataFrame) -> DataFrame:
    """Distinct (role_name, allowed_region) pairs with a non-null region."""
    return role_map.where(F.col("allowed_region").isNotNull()).select("role_name", "allowed_region").distinct()


def row_policy(mart: DataFrame, role_map: DataFrame, role: str, column: str = "region") -> DataFrame:
    """The rows of ``mart`` that ``role`` may see (a semi-join; rows never repeat)."""
    if role == ADMIN_ROLE:
        return mart
    allowed = role_pairs(role_map).where(F.col("role_name") == role).select("allowed_region")
    return mart.join(allowed, mart[column] == allowed["allowed_region"], "left_semi")


def visible_counts(mart: DataFrame, role_map: DataFrame, column: str = "region") -> DataFrame:
    """Rows each role sees: ACCOUNTADMIN and every mapped role, zeros included.

    A null role in the map is a role that sees nothing.

    One pass: the mart's rows are counted per region first (combined
    map-side), and only those per-region counts meet the role map.
    """
    per_region = mart.groupBy(F.col(column).alias("allowed_region")).agg(F.count(F.lit(1)).alias("n"))
    pairs = role_pairs(role_map)
    per_role = pairs.join(per_region, "allowed_region").groupBy("role_name").agg(F.sum("n").alias("n"))
    roles = role_map.select("role_name").distinct()
    mapped = roles.join(per_role.where("role_name is not null"), "role_name", "left").select("role_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("visible_rows"))
    admin = mart.agg(F.count(F.lit(1)).cast("bigint").alias("visible_rows")).select(
        F.lit(ADMIN_ROLE).alias("role_name"), "visible_rows"
    )
    return mapped.where(~F.col("role_name").eqNullSafe(ADMIN_ROLE)).unionByName(admin)


def admin_only(mart: DataFrame, role_map: DataFrame, column: str = "region") -> DataFrame:
    """Rows no mapped role can see: null regions or regions no role lists."""
    regions = role_map.where(F.col("allowed_region").isNotNull()).select("allowed_region").distinct()
    return mart.join(regions, mart[column] == regions["allowed_region"], "left_anti")


def extract_changes(mart_log: DataFrame, role_map: DataFrame) -> DataFrame:
    """What every run adds to, changes in and removes from each role's copy of the mart.

    A sale whose region changes leaves the copies of roles that may no longer
    see it and enters those of others. A removed row has no values but its key.
    """
    none = F.array().cast("array<string>")
    roles = role_pairs(role_map).where("role_name is not null").groupBy("allowed_region").agg(F.collect_set("role_name").alias("roles"))
    earlier = F.lag("region").over(Window.partitionBy("sale_id").orderBy("commit_time"))
    versions = mart_log.withColumn("_earlier", earlier)
    for region, readers in (("_earlier", "_before"), ("region", "_after")):
        allowed = roles.select(F.col("allowed_region").alias(region), F.col("roles").alias(readers))
        versions = versions.join(allowed, region, "left")
    readers = lambda c: F.array_union(F.coalesce(c, none), F.array(F.lit(ADMIN_ROLE)))
    before = F.when(F.col("action") == "insert", none).otherwise(readers("_before"))
    versions = versions.withColumns({"_before": before, "_after": readers("_after")})
    seen = versions.withColumn("role_name", F.explode(F.array_union("_before", "_after")))
    holds = lambda c: F.array_contains(c, F.col("role_name"))
    change = F.when(~holds("_before"), "insert").when(~holds("_after"), "delete").otherwise("update")
    values = [F.when(holds("_after"), F.col(c)).alias(c) for c in MART_COLUMNS[1:]]
    return seen.select("role_name", F.col("commit_time").alias("run_time"), "sale_id", change.alias("change"), *values)


def create_secure_view(spark: SparkSession, mart: DataFrame, role_map: DataFrame, name: str = "secure_mart") -> str:
    """Define one temporary view that filters the mart by the reader's role.

    The role is the session variable ``reader_role``; each read of the view
    applies the policy for the role set at that time (``set_reader_role``),
    without redefining the view.
    """
    mart.createOrReplaceTempView(f"_{name}_rows")
    role_pairs(role_map).createOrReplaceTempView(f"_{name}_roles")
    spark.sql(f"DECLARE OR REPLACE VARIABLE {ROLE_VARIABLE} STRING DEFAULT '{ADMIN_ROLE}'")
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY VIEW {name} AS
        SELECT m.* FROM _{name}_rows m
        WHERE {ROLE_VARIABLE} = '{ADMIN_ROLE}'
           OR EXISTS (SELECT 1 FROM _{name}_roles r
                      WHERE r.role_name = {ROLE_VARIABLE} AND r.allowed_region = m.region)
        """
    )
    return name


def set_reader_role(spark: SparkSession, role: str) -> None:
    spark.sql(f"SET VARIABLE {ROLE_VARIABLE} = :role", args={"role": role})
