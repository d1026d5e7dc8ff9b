"""Table layouts and the per-entity rules that drive cleaning and merging.

CSV deliveries bind fields by position, so column order here is the file
layout. Ids are BIGINT, money is DECIMAL and timestamps carry no zone
(TIMESTAMP_NTZ).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LOAD_COLUMNS = ("file_name", "load_time")

SALES_SOURCE = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("amount", T.DecimalType(10, 2)),
        T.StructField("discount_applied", T.DecimalType(5, 2)),
        T.StructField("region", T.StringType()),
        T.StructField("data_source", T.StringType()),
        T.StructField("last_updated", T.TimestampNTZType()),
    ]
)

CUSTOMERS_SOURCE = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("registration_date", T.DateType()),
        T.StructField("country", T.StringType()),
        T.StructField("last_updated", T.TimestampNTZType()),
    ]
)

_LOAD_FIELDS = [
    T.StructField("file_name", T.StringType()),
    T.StructField("load_time", T.TimestampNTZType()),
]

RAW_SALES = T.StructType(SALES_SOURCE.fields + _LOAD_FIELDS)
RAW_CUSTOMERS = T.StructType(CUSTOMERS_SOURCE.fields + _LOAD_FIELDS)

MART = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("discount_applied", T.DecimalType(5, 2)),
    ]
)
MART_COLUMNS = tuple(MART.fieldNames())

FILE_LOAD_LOG = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("checksum", T.StringType()),
        T.StructField("load_time", T.TimestampNTZType()),
    ]
)

ROLE_REGION_MAP = T.StructType(
    [
        T.StructField("role_name", T.StringType()),
        T.StructField("allowed_region", T.StringType()),
    ]
)

LANDING_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Entity:
    """How one delivered record type is validated, ranked and stored.

    ``required`` columns must be non-null for a raw row to be valid (checked
    in order, which also names the first broken rule). ``positive`` columns
    must additionally be > 0. ``declared_not_null`` are the clean table's
    NOT NULL columns, checked before any merge writes. The newest valid
    version per ``key`` wins: greatest ``version`` with null ranking first,
    then the remaining source columns ascending with nulls last.
    """

    clean_table: str
    raw_table: str
    source: T.StructType
    key: str
    required: tuple[str, ...]
    positive: tuple[str, ...]
    declared_not_null: tuple[str, ...]
    version: str = "last_updated"

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.source.fieldNames())

    @property
    def raw_columns(self) -> tuple[str, ...]:
        return self.columns + LOAD_COLUMNS

    @property
    def tie_break(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c not in (self.key, self.version))

    @property
    def raw_schema(self) -> T.StructType:
        return T.StructType(self.source.fields + _LOAD_FIELDS)


SALES = Entity(
    clean_table="sales_clean",
    raw_table="raw_sales",
    source=SALES_SOURCE,
    key="sale_id",
    required=("sale_id", "customer_id", "sale_date"),
    positive=("discount_applied",),
    declared_not_null=("sale_id", "customer_id", "product_id", "store_id", "sale_date", "amount"),
)

CUSTOMERS = Entity(
    clean_table="customers_clean",
    raw_table="raw_customers",
    source=CUSTOMERS_SOURCE,
    key="customer_id",
    required=("customer_id", "first_name", "last_name", "email", "registration_date"),
    positive=(),
    declared_not_null=("customer_id", "first_name", "last_name", "email", "registration_date"),
)

ENTITIES = {SALES.raw_table: SALES, CUSTOMERS.raw_table: CUSTOMERS}

# Regions that each role may see in a new warehouse.
ROLE_REGIONS = (("ASIA", "Asia"), ("NORTH AMERICA", "North America"), ("EUROPE", "Europe"))

# SQL of the values that columns take in rows written without them.
DEFAULTS = {"sales_clean": {"discount_applied": "0"}, "file_load_log": {"load_time": "localtimestamp()"}}

# The role that bypasses the region row policy and sees every mart row.
ADMIN_ROLE = "ACCOUNTADMIN"

# Days of history kept on raw, clean and mart tables.
RETENTION_DAYS = 7
