"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

FAR_FUTURE = "9999-12-31 23:59:59.999999"


def ts_lit(value: str | _dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal from ``yyyy-MM-dd HH:mm:ss[.ffffff]`` text or a naive datetime."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def minus_seconds(ts: Column, seconds: int) -> Column:
    """``ts`` moved back by a whole number of seconds (a day-time interval)."""
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))


def newest_first_key(version: str, tie_break: tuple[str, ...]) -> Column:
    """A struct whose minimum picks the newest version of a record.

    Order: a null ``version`` first, then the greatest ``version``, then each
    tie-break column ascending with nulls last. Text compares as UTF-8 bytes,
    which is code point order. Used with ``F.min`` so the choice is a
    partial (map-side) aggregate instead of a sort of each whole key group. The
    version is compared as wall-clock time, whatever the session's time zone.
    """
    v = F.col(version)
    parts = [
        v.isNotNull().alias("_v_present"),
        (ts_lit("1970-01-01 00:00:00") - v).alias("_v_desc"),
    ]
    for i, name in enumerate(tie_break):
        c = F.col(name)
        parts.append(c.isNull().alias(f"_t{i}_null"))
        parts.append(c.alias(f"_t{i}"))
    return F.struct(*parts)


def ranked_version(row: str, key_columns: tuple[str, ...]) -> list[Column]:
    """The tie-break columns of a ``newest_first_key`` column ``row``, under their own names."""
    return [F.col(row)[f"_t{i}"].alias(name) for i, name in enumerate(key_columns)]


def base_name(path: Column) -> Column:
    """The last segment of a ``/``-separated path."""
    return F.substring_index(path, "/", -1)


# Routing rules by file name, first match wins: a lower-cased name containing
# the word loads into the table.
ROUTES = (("sales", "raw_sales"), ("customers", "raw_customers"))


def route_target(file_name: Column) -> Column:
    """The raw table a delivery file loads into, or null when no rule matches."""
    lowered = F.lower(file_name)
    expr = None
    for word, table in ROUTES:
        cond = lowered.contains(word)
        expr = F.when(cond, F.lit(table)) if expr is None else expr.when(cond, F.lit(table))
    return expr.otherwise(F.lit(None).cast("string"))


def checksum(content: Column) -> Column:
    """Lower-case hex MD5 of the text's UTF-8 bytes."""
    return F.md5(content.cast("binary"))


def snapshot_name(table: str, now: Column) -> Column:
    """``<TABLE>_CLONE_<yyyyMMdd_HHmmss>`` for a clone taken at ``now``."""
    return F.concat(F.lit(f"{table.upper()}_CLONE_"), F.date_format(now, "yyyyMMdd_HHmmss"))


def initcap_words(text: Column) -> Column:
    """Upper-case a letter at the start or after white space, lower-case the rest.

    Characters without case (CJK, digits, hyphen, apostrophe) stay as they are.
    """
    words = F.regexp_extract_all(text, F.lit(r"(?U)(\s+|\S+)"), F.lit(1))
    return F.array_join(F.transform(words, F.initcap), "")
