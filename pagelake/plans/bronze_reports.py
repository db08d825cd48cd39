"""Reports over the raw bronze archive, before or beside the silver rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagelake.operators import clean, quality, summary
from pagelake.plans.sql import RECORD_LIST, SURVIVOR_ORDER, WHITE_SPACE
from pagelake.sources.tables import landed_records
from pagelake.spec import LANDING_COLUMNS, RECORD_COLUMNS


def raw_record_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Landed rows per raw (country, type), before any cleaning, to size partitions and spot skew."""
    rows = landed_records(spark, tables).select("country", "brewery_type")
    return summary.count_by(rows, ["country", "brewery_type"], "rows")


RAW_ROWS_PER_COUNTRY_AND_TYPE_SQL = """
SELECT country, brewery_type, count(*) AS rows FROM landed_records GROUP BY country, brewery_type"""


def dedupe_by_id(spark: SparkSession, tables: str) -> DataFrame:
    """One record per id by the silver survivor rule, with no filter and no trim."""
    return clean.curated_without_filter(landed_records(spark, tables))


ONE_RECORD_PER_ID_SQL = f"""
SELECT {RECORD_LIST} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {SURVIVOR_ORDER}) AS rn FROM landed_records
) ranked WHERE rn = 1"""


def quarantine_incomplete_records(spark: SparkSession, tables: str) -> DataFrame:
    """Landed rows lacking country or type, whole, with the reason."""
    return quality.quarantine(landed_records(spark, tables).select(*RECORD_COLUMNS, *LANDING_COLUMNS))


INCOMPLETE_RECORDS_SQL = f"""
SELECT {RECORD_LIST}, source_file, page, run_id, landed_at,
       CASE WHEN country IS NULL AND brewery_type IS NULL THEN 'both'
            WHEN country IS NULL THEN 'country' ELSE 'brewery_type' END AS reason
FROM landed_records WHERE country IS NULL OR brewery_type IS NULL"""


def country_trim_report(spark: SparkSession, tables: str) -> DataFrame:
    """Each raw country spelling, the value it becomes in silver, and its row count."""
    return quality.country_trim_report(landed_records(spark, tables))


COUNTRY_TRIM_SQL = """
SELECT country AS raw_country, nullif(trim(country, ' '), '') AS silver_country,
       nullif(trim(country, ' '), '') IS DISTINCT FROM country AS changed, count(*) AS rows
FROM landed_records GROUP BY country"""


def country_spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Country spellings that differ only in surrounding white space or letter case."""
    return quality.spelling_variants(landed_records(spark, tables))


SPELLING_VARIANTS_SQL = f"""
WITH v AS (
  SELECT country, lower(regexp_replace(country, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')) AS form
  FROM landed_records WHERE country IS NOT NULL
)
SELECT form, list_sort(list(DISTINCT country)) AS variants, count(*) AS rows
FROM v GROUP BY form HAVING count(DISTINCT country) >= 2"""


def conflicting_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Ids whose complete copies disagree on country or type."""
    return quality.conflicting_duplicates(landed_records(spark, tables))


CONFLICTING_COPIES_SQL = """
WITH valid AS (
  SELECT id, nullif(trim(country, ' '), '') AS c, brewery_type AS t
  FROM landed_records WHERE id IS NOT NULL AND country IS NOT NULL AND brewery_type IS NOT NULL
)
SELECT id,
       list_sort(list_distinct(list(c)) || CASE WHEN bool_or(c IS NULL) THEN [NULL::VARCHAR] ELSE []::VARCHAR[] END, 'ASC', 'NULLS LAST') AS countries,
       list_sort(list_distinct(list(t)), 'ASC', 'NULLS LAST') AS types,
       count(*) AS copies
FROM valid GROUP BY id
HAVING count(DISTINCT (c, t)) > 1"""


def data_quality_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Landed rows failing each record check, with the total, one row per check."""
    return quality.quality_summary(landed_records(spark, tables))


QUALITY_CHECKS_SQL = """
WITH r AS (SELECT *, count(*) OVER (PARTITION BY id) AS id_rows FROM landed_records),
c AS (
  SELECT
    count(*) FILTER (WHERE id IS NULL) AS id_null,
    count(*) FILTER (WHERE name IS NULL) AS name_null,
    count(*) FILTER (WHERE country IS NULL) AS country_null,
    count(*) FILTER (WHERE country IS NOT NULL AND trim(country, ' ') = '') AS country_blank,
    count(*) FILTER (WHERE country IS NOT NULL AND country <> trim(country, ' ') AND trim(country, ' ') <> '') AS country_padded,
    count(*) FILTER (WHERE regexp_matches(country, '^[\\t\\n\\x0B\\f\\r\\x85\\xA0\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]|[\\t\\n\\x0B\\f\\r\\x85\\xA0\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]$')) AS country_other_space,
    count(*) FILTER (WHERE brewery_type IS NULL) AS type_null,
    count(*) FILTER (WHERE brewery_type IS NOT NULL AND brewery_type <> lower(brewery_type)) AS type_not_lower,
    count(*) FILTER (WHERE (longitude IS NULL) <> (latitude IS NULL)) AS coordinates_partial,
    count(*) FILTER (WHERE coalesce(id, name, brewery_type, address_1, address_2, address_3, city, state_province,
                                    postal_code, country, phone, website_url, state, street) IS NULL
                       AND longitude IS NULL AND latitude IS NULL) AS record_all_null,
    count(*) FILTER (WHERE id IS NOT NULL AND id_rows > 1) AS id_repeated,
    count(*) AS total
  FROM r
)
SELECT check_name, failing, total FROM c
UNPIVOT (failing FOR check_name IN (id_null, name_null, country_null, country_blank, country_padded,
         country_other_space, type_null, type_not_lower, coordinates_partial, record_all_null, id_repeated))"""
