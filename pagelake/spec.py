"""The brewery record, the roles of its columns, and the table presets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The sixteen fields of a brewery record, in the order the listing sends them.
RECORD_COLUMNS: tuple[str, ...] = (
    "id",
    "name",
    "brewery_type",
    "address_1",
    "address_2",
    "address_3",
    "city",
    "state_province",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
    "state",
    "street",
)

# Record fields that hold numbers; every other field is text.
NUMERIC_COLUMNS: tuple[str, ...] = ("longitude", "latitude")

RECORD_SCHEMA = StructType(
    [
        StructField(name, DoubleType() if name in NUMERIC_COLUMNS else StringType(), True)
        for name in RECORD_COLUMNS
    ]
)

# Columns the landing process adds to each bronze record.
LANDING_COLUMNS: tuple[str, ...] = ("source_file", "page", "run_id", "landed_at")

# A landed bronze row: the record, then where and when it was landed.
LANDED_SCHEMA = StructType(
    [
        *RECORD_SCHEMA.fields,
        StructField("source_file", StringType(), True),
        StructField("page", IntegerType(), True),
        StructField("run_id", LongType(), True),
        StructField("landed_at", TimestampType(), True),
    ]
)


@dataclass(frozen=True)
class TableSpec:
    """How a listing's records become silver and gold.

    keys          columns that identify an entity; silver keeps one row per key
    required      rows with a NULL in any of these never reach silver
    trimmed       text columns stripped of U+0020 at both ends, blank made NULL
    partition_by  silver's directory layout
    group_by      gold's grouping columns
    """

    schema: StructType
    keys: tuple[str, ...]
    required: tuple[str, ...]
    trimmed: tuple[str, ...]
    partition_by: tuple[str, ...]
    group_by: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(field.name for field in self.schema.fields)

    @property
    def order_columns(self) -> tuple[str, ...]:
        """Non-key columns in schema order: they pick the surviving copy of a key."""
        return tuple(c for c in self.columns if c not in self.keys)


BREWERIES = TableSpec(
    schema=RECORD_SCHEMA,
    keys=("id",),
    required=("country", "brewery_type"),
    trimmed=("country",),
    partition_by=("country",),
    group_by=("country", "brewery_type"),
)
