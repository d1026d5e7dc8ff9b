"""Validation and newest-version-per-key selection.

Filtering always precedes ranking: the newest *valid* version wins, so a
newer invalid delivery never hides an older valid one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import initcap_words, newest_first_key, ranked_version
from quayside.schemas import CUSTOMERS, SALES, Entity


def reject_rules(entity: Entity) -> list[tuple[str, Column]]:
    """(reason, broken) pairs in the order a raw row is checked."""
    rules = [(f"null_{c}", F.col(c).isNull()) for c in entity.required]
    for c in entity.positive:
        rules.append(("no_discount" if c == "discount_applied" else f"not_positive_{c}", ~F.coalesce(F.col(c) > 0, F.lit(False))))
    return rules


def is_valid(entity: Entity) -> Column:
    """True when a raw row passes every rule of ``entity``."""
    broken = [cond for _, cond in reject_rules(entity)]
    out = broken[0]
    for cond in broken[1:]:
        out = out | cond
    return ~out


def first_broken_rule(entity: Entity) -> Column:
    """Name of the first rule a raw row breaks, or null for a valid row."""
    expr = None
    for reason, cond in reject_rules(entity):
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def valid_rows(raw: DataFrame, entity: Entity) -> DataFrame:
    return raw.where(is_valid(entity))


def latest_per_key(df: DataFrame, entity: Entity, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-null key: the newest version by the entity's ranking.

    Implemented as ``min`` over a ranking struct grouped by key, so Spark
    aggregates partially on the map side: a hot key contributes one row per
    map task to the shuffle, never its whole group. ``extra`` columns travel
    with the winning row.
    """
    others = [entity.version, *extra]
    ranked = df.where(F.col(entity.key).isNotNull()).groupBy(entity.key).agg(newest(entity, extra).alias("_w"))
    found = {c: F.col("_w.p")[c].alias(c) for c in others} | dict(zip(entity.tie_break, ranked_version("_w.k", entity.tie_break)))
    return ranked.select(entity.key, *[found[c] for c in [*entity.columns, *extra] if c != entity.key])


def newest(entity: Entity, extra: tuple[str, ...] = ()) -> Column:
    """Aggregate that picks the newest version: its rank ``k`` and the columns ``p`` not in there.

    The rank holds every tie-break column already, so no value is shuffled twice.
    """
    return F.min(F.struct(newest_first_key(entity.version, entity.tie_break).alias("k"), F.struct(entity.version, *extra).alias("p")))


def clean(raw: DataFrame, entity: Entity) -> DataFrame:
    """Valid rows reduced to the newest version per key, source columns only."""
    return latest_per_key(valid_rows(raw, entity), entity).select(*entity.columns)


def clamp_negative(df: DataFrame, column: str) -> DataFrame:
    """Negative values become zero of the same type; null stays null."""
    dtype = df.schema[column].dataType
    c = F.col(column)
    return df.withColumn(column, F.when(c < 0, F.lit(0).cast(dtype)).otherwise(c).cast(dtype))


def clean_sales(raw_sales: DataFrame) -> DataFrame:
    """Newest valid version of each sale, negative amounts set to 0.00."""
    return clamp_negative(clean(raw_sales, SALES), "amount")


def fill_email(raw_customers: DataFrame, placeholder: str) -> DataFrame:
    """Replace null emails with a placeholder, before validation."""
    return raw_customers.withColumn("email", F.coalesce(F.col("email"), F.lit(placeholder)))


def initcap_names(df: DataFrame) -> DataFrame:
    """Put first and last names into initial-capital form."""
    return df.withColumns({c: initcap_words(F.col(c)) for c in ("first_name", "last_name")})


def clean_customers(raw_customers: DataFrame, *, initcap: bool = False, email_placeholder: str | None = None) -> DataFrame:
    """Newest complete version of each customer.

    ``email_placeholder`` fills missing emails before validation, so versions
    that lacked only an email can win. ``initcap`` rewrites the winners'
    names after ranking, so the choice is made on the delivered text.
    """
    raw = fill_email(raw_customers, email_placeholder) if email_placeholder is not None else raw_customers
    out = clean(raw, CUSTOMERS)
    return initcap_names(out) if initcap else out


def clean_entity(raw: DataFrame, entity: Entity) -> DataFrame:
    return clean_sales(raw) if entity is SALES else clean(raw, entity)


def latest_delivered_version(raw: DataFrame, entity: Entity) -> DataFrame:
    """Newest delivered version per key, valid or not, flagged with ``valid``."""
    flagged = raw.withColumn("valid", is_valid(entity))
    return latest_per_key(flagged, entity, extra=("valid",)).select(*entity.columns, "valid")


def validation_rejects(raw: DataFrame, entity: Entity) -> DataFrame:
    """Every raw row that cleaning drops, with the first rule it breaks."""
    return raw.withColumn("reason", first_broken_rule(entity)).where(F.col("reason").isNotNull())


def latest_version_ties(raw: DataFrame, entity: Entity) -> DataFrame:
    """Keys whose newest valid versions tie on the version column but differ.

    Null versions rank first and count as a tied value. One row per key with
    the tied value and the number of distinct tied source-column combinations.
    Each step is a grouped aggregate with map-side combining.
    """
    v = entity.version
    valid = valid_rows(raw, entity).where(F.col(entity.key).isNotNull())
    top = valid.groupBy(entity.key).agg(
        F.max(F.col(v).isNull()).alias("_top_null"),
        F.max(v).alias("_top_value"),
    )
    tied = valid.join(top, entity.key).where(
        F.when(F.col("_top_null"), F.col(v).isNull()).otherwise(F.col(v) == F.col("_top_value"))
    )
    versions = tied.select(*entity.columns).distinct()
    return (
        versions.groupBy(entity.key)
        .agg(F.first(v).alias("last_updated"), F.count(F.lit(1)).alias("tied_versions"))
        .where(F.col("tied_versions") >= 2)
        .select(F.lit(entity.raw_table).alias("table_name"), F.col(entity.key).alias("key_value"), "last_updated", "tied_versions")
    )


def duplicate_keys(raw: DataFrame, entity: Entity) -> DataFrame:
    """Raw keys delivered more than once, plus the null key if present.

    ``rows`` counts raw rows, ``versions`` distinct source-column combinations
    (nulls equal to nulls). Two grouped aggregates, both combined map-side.
    """
    per_version = raw.groupBy(*entity.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_version.groupBy(entity.key).agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_key.where((F.col("rows") > 1) | F.col(entity.key).isNull()).select(
        F.lit(entity.raw_table).alias("table_name"),
        F.col(entity.key).alias("key_value"),
        F.col("rows").cast("bigint"),
        F.col("versions").cast("bigint"),
    )
