"""Reports over silver and gold curated from the whole bronze archive.

Silver: landed records with a country and a type, one per id (the smallest
copy by the other fifteen fields, NULLs last), country stripped of spaces at
both ends with blanks made NULL. Gold: silver rows per country and type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.functions.text import silver_text
from pagelake.operators import clean, quality, similar, summary
from pagelake.plans.sql import SILVER
from pagelake.sources.tables import landed_records


def silver(spark: SparkSession, tables: str) -> DataFrame:
    return clean.curate(landed_records(spark, tables))


def gold(spark: SparkSession, tables: str) -> DataFrame:
    return summary.gold(silver(spark, tables))


def similar_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Silver breweries that are probably listed twice: two ids in one city with nearly the same name."""
    return similar.similar_listings(silver(spark, tables))


def country_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Silver breweries per country: gold rolled up over types."""
    return summary.count_by(silver(spark, tables).select("country"), ["country"], "breweries")


BREWERIES_PER_COUNTRY_SQL = f"""
WITH silver AS ({SILVER})
SELECT country, count(*) AS breweries FROM silver GROUP BY country"""


def type_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Silver breweries per brewery type over all countries."""
    return summary.count_by(silver(spark, tables).select("brewery_type"), ["brewery_type"], "breweries")


BREWERIES_PER_TYPE_SQL = f"""
WITH silver AS ({SILVER})
SELECT brewery_type, count(*) AS breweries FROM silver GROUP BY brewery_type"""


def top_countries(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` countries with the most silver breweries, ranked."""
    totals = country_totals(spark, tables).where(F.col("country").isNotNull())
    top = summary.ranked(totals, [F.col("breweries").desc(), F.col("country").asc()], k)
    return top.select("rank", "country", "breweries")


TOP_TEN_COUNTRIES_SQL = f"""
WITH silver AS ({SILVER}),
totals AS (SELECT country, count(*) AS breweries FROM silver WHERE country IS NOT NULL GROUP BY country)
SELECT CAST(row_number() OVER (ORDER BY breweries DESC, country ASC) AS INTEGER) AS rank, country, breweries
FROM totals ORDER BY breweries DESC, country ASC LIMIT 10"""


def type_share_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Each type's share of its country's silver breweries."""
    return summary.share_within(gold(spark, tables), ["country"]).select("country", "brewery_type", "count", "share")


TYPE_SHARE_SQL = f"""
WITH silver AS ({SILVER}),
gold AS (SELECT country, brewery_type, count(*) AS count FROM silver GROUP BY country, brewery_type)
SELECT country, brewery_type, count,
       CAST(count AS DOUBLE) / sum(count) OVER (PARTITION BY country) AS share
FROM gold"""


def city_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Silver breweries per country, state or province and city."""
    dims = ["country", "state_province", "city"]
    return summary.count_by(silver(spark, tables).select(*dims), dims, "breweries")


BREWERIES_PER_CITY_SQL = f"""
WITH silver AS ({SILVER})
SELECT country, state_province, city, count(*) AS breweries FROM silver GROUP BY country, state_province, city"""


def country_type_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Gold as a matrix: one row per country, one count column per brewery type (0 when absent)."""
    return summary.pivot_counts(gold(spark, tables), "country", "brewery_type")


def _filled(column: str) -> Column:
    return F.col(column).isNotNull() & (F.col(column) != F.lit(""))


def completeness_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Per silver country: breweries, and how many have coordinates, a phone, a website."""
    s = silver(spark, tables)
    return s.groupBy("country").agg(
        F.count(F.lit(1)).alias("breweries"),
        F.count(F.when(F.col("longitude").isNotNull() & F.col("latitude").isNotNull(), 1)).alias("with_coordinates"),
        F.count(F.when(_filled("phone"), 1)).alias("with_phone"),
        F.count(F.when(_filled("website_url"), 1)).alias("with_website"),
    )


COMPLETENESS_SQL = f"""
WITH silver AS ({SILVER})
SELECT country, count(*) AS breweries,
       count(*) FILTER (WHERE longitude IS NOT NULL AND latitude IS NOT NULL) AS with_coordinates,
       count(*) FILTER (WHERE phone IS NOT NULL AND phone <> '') AS with_phone,
       count(*) FILTER (WHERE website_url IS NOT NULL AND website_url <> '') AS with_website
FROM silver GROUP BY country"""


def gold_preview(spark: SparkSession, tables: str, rows: int = 20) -> DataFrame:
    """The first ``rows`` gold rows by country, then type, NULLs last, numbered."""
    order = [F.col("country").asc_nulls_last(), F.col("brewery_type").asc_nulls_last()]
    return summary.ranked(gold(spark, tables), order, rows).select("rank", "country", "brewery_type", "count")


GOLD_PREVIEW_SQL = f"""
WITH silver AS ({SILVER}),
gold AS (SELECT country, brewery_type, count(*) AS count FROM silver GROUP BY country, brewery_type)
SELECT CAST(row_number() OVER (ORDER BY country ASC NULLS LAST, brewery_type ASC NULLS LAST) AS INTEGER) AS rank,
       country, brewery_type, count
FROM gold ORDER BY country ASC NULLS LAST, brewery_type ASC NULLS LAST LIMIT 20"""


def approx_breweries_per_country(spark: SparkSession, tables: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct ids per (trimmed) country over the whole archive.

    HyperLogLog++ with relative standard deviation ``rsd``; the default 0.02
    keeps estimates within 10% (five standard deviations) of the exact count.
    """
    rows = landed_records(spark, tables).where(F.col("id").isNotNull())
    return quality.approx_distinct_per_group(rows, silver_text("country").alias("country"), "id", "approx_breweries", rsd)


SILVER_SQL = SILVER

GOLD_SQL = f"""
WITH silver AS ({SILVER})
SELECT country, brewery_type, count(*) AS count FROM silver GROUP BY country, brewery_type"""

ONE_COUNTRY_SQL = f"""
WITH silver AS ({SILVER})
SELECT * FROM silver WHERE country = 'United States'"""
