"""Checks on bronze records before they are cleaned.

These reports look at every landed row, repeats and broken files included,
and explain what the silver rules will do to them.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelake.functions.text import UNICODE_SPACE, silver_text, strip_spaces, strip_unicode_space
from pagelake.operators.clean import missing_reason
from pagelake.spec import BREWERIES, RECORD_COLUMNS, TableSpec

# White space other than U+0020 at either end of a value.
_OTHER_SPACE_AT_END = f"^[{UNICODE_SPACE}&&[^ ]]|[{UNICODE_SPACE}&&[^ ]]$"


def row_checks() -> dict[str, Column]:
    """Row-level record checks, each true when the row fails it, in report order."""
    country, kind = F.col("country"), F.col("brewery_type")
    stripped = strip_spaces(country)
    blank = country.isNotNull() & (stripped == F.lit(""))
    lon_null, lat_null = F.col("longitude").isNull(), F.col("latitude").isNull()
    return {
        "id_null": F.col("id").isNull(),
        "name_null": F.col("name").isNull(),
        "country_null": country.isNull(),
        "country_blank": blank,
        "country_padded": country.isNotNull() & (country != stripped) & ~blank,
        "country_other_space": F.coalesce(country.rlike(_OTHER_SPACE_AT_END), F.lit(False)),
        "type_null": kind.isNull(),
        "type_not_lower": kind.isNotNull() & (kind != F.lower(kind)),
        "coordinates_partial": lon_null != lat_null,
        "record_all_null": reduce(and_, [F.col(c).isNull() for c in RECORD_COLUMNS]),
    }


# The checks in report order; the last one needs the id counts, not just the row.
CHECK_NAMES: tuple[str, ...] = (
    "id_null",
    "name_null",
    "country_null",
    "country_blank",
    "country_padded",
    "country_other_space",
    "type_null",
    "type_not_lower",
    "coordinates_partial",
    "record_all_null",
    "id_repeated",
)


def quality_summary(bronze: DataFrame) -> DataFrame:
    """Rows failing each check, with the total row count, one row per check.

    One shuffle: rows are first summed per id (map-side partial sums), which
    also gives the repeat count of each id; a global sum follows.
    """
    checks = row_checks()
    per_id = bronze.groupBy("id").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(F.when(cond, 1).otherwise(0)).alias(name) for name, cond in checks.items()],
    )
    totals = per_id.agg(
        *[F.sum(name).cast("bigint").alias(name) for name in checks],
        F.sum(F.when(F.col("id").isNotNull() & (F.col("_rows") > 1), F.col("_rows")).otherwise(0))
        .cast("bigint")
        .alias("id_repeated"),
        F.sum("_rows").cast("bigint").alias("total"),
    )
    long = totals.unpivot("total", list(CHECK_NAMES), "check_name", "failing")
    return long.select("check_name", F.coalesce("failing", F.lit(0)).alias("failing"), F.coalesce("total", F.lit(0)).alias("total"))


def alerts(summary: DataFrame, limits: dict[str, float]) -> list[str]:
    """Checks whose share of failing rows exceeds its limit (a share from 0 to 1).

    The summary holds one row per check, so collecting it is bounded.
    """
    fired = []
    for row in summary.collect():
        limit = limits.get(row["check_name"])
        if limit is not None and row["total"] and row["failing"] / row["total"] > limit:
            fired.append(f"{row['check_name']}: {row['failing']} of {row['total']} rows fail (limit {limit:.2%})")
    return fired


def raise_on_alerts(summary: DataFrame, limits: dict[str, float]) -> None:
    fired = alerts(summary, limits)
    if fired:
        raise ValueError("data quality limits exceeded: " + "; ".join(fired))


def quarantine(bronze: DataFrame, spec: TableSpec = BREWERIES) -> DataFrame:
    """Rows missing a required column, kept whole, with the reason."""
    reason = missing_reason(spec.required)
    return bronze.where(reason.isNotNull()).withColumn("reason", reason)


def country_trim_report(bronze: DataFrame) -> DataFrame:
    """Each raw country spelling, what silver makes of it, and how many rows carry it."""
    raw = bronze.groupBy(F.col("country").alias("raw_country")).agg(F.count(F.lit(1)).alias("rows"))
    silver = silver_text("raw_country")
    return raw.select(
        "raw_country",
        silver.alias("silver_country"),
        (~silver.eqNullSafe(F.col("raw_country"))).alias("changed"),
        "rows",
    )


def spelling_variants(bronze: DataFrame) -> DataFrame:
    """Country spellings equal up to surrounding white space and letter case.

    Rows are counted per raw spelling first, so the grouping by form sees one
    row per spelling however skewed the countries are.
    """
    per_value = bronze.where(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("n"))
    form = F.lower(strip_unicode_space("country"))
    grouped = per_value.groupBy(form.alias("form")).agg(
        F.array_sort(F.collect_list("country")).alias("variants"),
        F.sum("n").cast("bigint").alias("rows"),
    )
    return grouped.where(F.size("variants") >= 2)


def conflicting_duplicates(bronze: DataFrame) -> DataFrame:
    """Ids whose complete copies disagree on (trimmed) country or type."""
    valid = bronze.where(F.col("id").isNotNull() & F.col("country").isNotNull() & F.col("brewery_type").isNotNull())
    pairs = valid.groupBy("id", silver_text("country").alias("c"), F.col("brewery_type").alias("t")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_id = pairs.groupBy("id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.collect_set("c").alias("cs"),
        F.max(F.col("c").isNull()).alias("c_null"),
        F.collect_set("t").alias("ts"),
        F.sum("n").cast("bigint").alias("copies"),
    )
    with_null = F.when(F.col("c_null"), F.array(F.lit(None).cast("string"))).otherwise(F.array().cast("array<string>"))
    return per_id.where(F.col("pairs") > 1).select(
        "id",
        F.array_sort(F.concat("cs", with_null)).alias("countries"),
        F.array_sort("ts").alias("types"),
        "copies",
    )


def approx_distinct_per_group(df: DataFrame, group: Column, value: str, name: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``value`` per group.

    The relative standard deviation ``rsd`` bounds the error: with 0.02 an
    estimate strays more than 10% only at five standard deviations. Each group
    keeps a fixed-size sketch (about 4 KB), merged map-side before the shuffle.
    """
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd).cast("bigint").alias(name))
