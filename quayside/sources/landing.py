"""Delivery files: discover, route, skip loaded, validate, parse, log.

A delivery listing has one row per file: ``path`` (below the landing root),
``modified_at``, ``length`` and ``content`` (the whole UTF-8 text). It comes
from a folder through ``list_folder`` (Spark's ``binaryFile`` source) or
from a table of files already read. Delivery files stay small (thousands of
lines) while their number grows with the data, so one row per file spreads
over tasks and the line-level work happens after an explode.

CSV layout: comma delimiter, one header line, LF line ends, no quote
character (quotes are ordinary text), ``NULL`` or an empty field is null.
Fields bind to the target layout by position.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.columns import base_name, checksum, route_target
from quayside.schemas import ENTITIES, FILE_LOAD_LOG

NULL_TOKENS = ("NULL", "")

# Strict text shapes accepted for each field type before the (ANSI) cast.
_SHAPES = {
    "bigint": r"^[+-]?[0-9]+\z",
    "decimal": r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z",
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "timestamp_ntz": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z",
}


def list_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` as a delivery listing (paths relative to ``root``)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    root_path = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:", "", root).rstrip("/") + "/"
    no_scheme = F.regexp_replace(F.col("path"), r"^[A-Za-z][A-Za-z0-9+.-]*:", "")
    rel = F.substring(no_scheme, F.locate(root_path, no_scheme) + len(root_path), F.length(no_scheme))
    return files.select(
        rel.alias("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.col("length"),
        F.col("content").cast("string").alias("content"),
    )


def _escape(text: str) -> str:
    return re.escape(text)


def discover(listing: DataFrame, folder: str = "landing") -> DataFrame:
    """Files directly in ``folder`` whose name ends with ``.csv`` (case-sensitive).

    Sub-folders, ``.CSV`` and ``.csv.bak`` are not picked up; header-only
    files are. An empty folder gives no rows.
    """
    pattern = "^" + _escape(folder.strip("/")) + r"/[^/]*\.csv\z"
    return listing.where(F.col("path").rlike(pattern)).withColumn("file_name", base_name(F.col("path")))


def route(files: DataFrame) -> DataFrame:
    """Add ``target``: the raw table by file name, null when skipped."""
    return files.withColumn("target", route_target(F.col("file_name")))


def with_checksum(files: DataFrame) -> DataFrame:
    return files.withColumn("checksum", checksum(F.col("content")))


def skip_loaded(routed: DataFrame, load_log: DataFrame) -> DataFrame:
    """Routed files not yet loaded with the same name and the same content.

    A null logged checksum never matches; repeated log rows count once.
    """
    logged = load_log.where(F.col("checksum").isNotNull()).select("file_name", "checksum").distinct()
    return with_checksum(routed.where(F.col("target").isNotNull())).join(
        logged, ["file_name", "checksum"], "left_anti"
    )


def _lines(files: DataFrame) -> DataFrame:
    """One row per data line (header skipped): file_name, target, line_no, line.

    The empty piece after a final line feed is not a line.
    """
    pieces = F.split(F.col("content"), "\n", -1)
    body = F.when(F.col("content").endswith("\n"), F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    return files.select("file_name", "target", F.posexplode(body).alias("line_no", "line")).where(F.col("line_no") > 0)


def _parse_field(raw: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(value, ok) for one text field; a null token parses as null."""
    is_null = raw.isin(*NULL_TOKENS)
    name = dtype.simpleString()
    if isinstance(dtype, T.StringType):
        return F.when(is_null, F.lit(None).cast("string")).otherwise(raw), F.lit(True)
    shape = _SHAPES["decimal" if isinstance(dtype, T.DecimalType) else name]
    shaped = raw.rlike(shape)
    value = F.when(is_null | ~shaped, F.lit(None).cast(dtype)).otherwise(raw.try_cast(dtype))
    ok = is_null | (shaped & value.isNotNull())
    return value, ok


def parse_lines(files: DataFrame, target: str) -> DataFrame:
    """Typed rows of ``files`` in ``target``'s source layout, with ``line_ok``.

    A line is bad when it has the wrong number of fields or a value that does
    not parse or does not fit its type (e.g. a discount of 1000.00 in
    DECIMAL(5,2)).
    """
    entity = ENTITIES[target]
    fields = entity.source.fields
    lines = _lines(files.where(F.col("target") == target))
    parts = lines.withColumn("_f", F.split(F.col("line"), ",", -1))
    typed = []
    oks = [F.size("_f") == len(fields)]
    for i, f in enumerate(fields):
        value, ok = _parse_field(F.get(F.col("_f"), i), f.dataType)
        typed.append(F.when(F.size("_f") == len(fields), value).alias(f.name))
        oks.append(ok)
    line_ok = oks[0]
    for ok in oks[1:]:
        line_ok = line_ok & ok
    return parts.select("file_name", "line_no", *typed, line_ok.alias("line_ok"))


def rejected_lines(files: DataFrame) -> DataFrame:
    """Every bad line with the first field that fails, for the sender to mend.

    ``line_number`` counts the header as line 1. A wrong number of fields is
    reported as such; a number outside its type's range as ``overflow``, any
    other text that does not parse as ``unparsable``.
    """
    out = None
    for target, entity in ENTITIES.items():
        lines = _lines(files.where(F.col("target") == target)).withColumn("_f", F.split("line", ",", -1))
        whole = F.size("_f") == len(entity.source.fields)
        failed = F.when(~whole, F.struct(F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("string").alias("field_value"), F.lit("field_count").alias("reason")))
        for i, f in enumerate(entity.source.fields):
            text = F.get("_f", i)
            _, ok = _parse_field(text, f.dataType)
            number = _SHAPES["decimal" if isinstance(f.dataType, T.DecimalType) else "bigint"]
            overflow = text.rlike(number) if isinstance(f.dataType, T.NumericType) else F.lit(False)
            reason = F.when(overflow, "overflow").otherwise("unparsable")
            failed = failed.when(~ok, F.struct(F.lit(f.name).alias("column_name"), text.alias("field_value"), reason.alias("reason")))
        part = lines.select("file_name", "target", (F.col("line_no") + 1).cast("bigint").alias("line_number"), failed.alias("failed")).where("failed is not null")
        part = part.select("file_name", "target", "line_number", "failed.*")
        out = part if out is None else out.unionByName(part)
    return out


def parse_once(files: DataFrame) -> dict[str, DataFrame]:
    """The typed lines of all files by target, kept in the shared folder."""
    return {target: parse_lines(files, target).checkpoint() for target in ENTITIES}


def validate(files: DataFrame, parsed: dict[str, DataFrame] | None = None) -> DataFrame:
    """Per file: data_lines, bad_lines and accepted (no bad line).

    Header-only files are accepted with zero lines. ``parsed`` are the files'
    lines, if they have been parsed before.
    """
    checked = None
    for target in ENTITIES:
        part = (parsed[target] if parsed else parse_lines(files, target)).select("file_name", "line_ok")
        checked = part if checked is None else checked.unionByName(part)
    per_file = checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(~F.col("line_ok")).alias("bad_lines"),
    )
    out = files.select("file_name", "target").join(per_file, "file_name", "left")
    return out.select(
        "file_name",
        "target",
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines"),
        (F.coalesce("bad_lines", F.lit(0)) == 0).alias("accepted"),
    )


def delivered_rows(parsed: dict[str, DataFrame], accepted: DataFrame, target: str, load_time: Column) -> DataFrame:
    """Raw-table rows for the accepted files of ``target``, stamped for the load."""
    entity = ENTITIES[target]
    rows = parsed[target].join(accepted.select("file_name"), "file_name", "left_semi")
    return rows.select(*entity.columns, "file_name", load_time.alias("load_time"))


def log_rows(loaded: DataFrame, load_time: Column) -> DataFrame:
    """One load-log row per loaded file: base name, content checksum, time."""
    files = loaded if "checksum" in loaded.columns else with_checksum(loaded)
    return files.select("file_name", "checksum", load_time.alias("load_time")).select(*FILE_LOAD_LOG.fieldNames())
