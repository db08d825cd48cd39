"""The pipeline run over the harvest's tables, writing real lake tables.

Each report here runs jobs that write bronze, silver or gold under a fresh
folder of the session's shared checkpoint location and returns what it reads
back, so the result shows what a reader of the stored tables would see.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from pagelake.operators.runs import RUN_ORDER, runs_in_both
from pagelake.plans import archive, jobs, publishing, recycling, standardising
from pagelake.sources.lake import fresh_location
from pagelake.sources.storage import FORMATS, read_page_texts, read_table, write_table
from pagelake.sources.tables import harvest_runs, landed_records, page_responses
from pagelake.plans.sql import SILVER, SURVIVOR_ORDER, WHITE_SPACE, silver_of
from pagelake.spec import BREWERIES, LANDED_SCHEMA, RECORD_COLUMNS


def ingest_api_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Lands every logged run's accepted pages as page files and reads them back.

    Runs are cut at their first page that is not data (``on_error="stop"``
    keeps the pages before an error). Returns run_id, page, records and the
    body exactly as the API sent it.
    """
    bronze = fresh_location(spark, "bronze")
    jobs.ingest(page_responses(spark, tables), bronze, on_error="stop")
    files = read_page_texts(spark, bronze)
    return files.select(
        F.col("run_id").cast("bigint").alias("run_id"),
        F.col("page").cast("int").alias("page"),
        F.json_array_length("body").cast("int").alias("records"),
        "body",
    )


def curate_silver(spark: SparkSession, tables: str) -> DataFrame:
    """Curates the bronze archive into silver stored by country and reads it back."""
    silver = fresh_location(spark, "silver")
    jobs.curate(landed_records(spark, tables), silver)
    return read_table(spark, silver, BREWERIES.schema)


def _stored_silver(spark: SparkSession, tables: str) -> str:
    silver = fresh_location(spark, "silver")
    jobs.curate(landed_records(spark, tables), silver, validate=False)
    return silver


def summarise_gold(spark: SparkSession, tables: str) -> DataFrame:
    """Curates the archive, summarises silver into gold, and reads gold back."""
    silver = _stored_silver(spark, tables)
    gold = fresh_location(spark, "gold")
    jobs.summarise(spark, silver, gold)
    return jobs.read_gold(spark, gold)


def full_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Ingests, curates and summarises the latest logged run; returns its stored gold."""
    report = jobs.refresh(page_responses(spark, tables), fresh_location(spark, "lake"), on_error="stop")
    return jobs.read_gold(spark, report.gold)


def refresh_every_run(spark: SparkSession, tables: str) -> DataFrame:
    """Backfills per-run gold for every logged run into a table partitioned by run; reads it back."""
    path = fresh_location(spark, "gold_by_run")
    jobs.refresh_runs(page_responses(spark, tables), path)
    return jobs.read_gold_per_run(spark, path)


def gold_history_from_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Stores the gold of every archived run partitioned by run and reads it back."""
    path = fresh_location(spark, "gold_history")
    landed = landed_records(spark, tables)
    jobs.write_gold_per_run(jobs.gold_per_run_from_archive(landed), landed, path)
    return jobs.read_gold_per_run(spark, path)


def stage_row_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Row counts of every curate and summarise stage, observed while the tables were written."""
    silver, gold = fresh_location(spark, "silver"), fresh_location(spark, "gold")
    curated = jobs.curate(landed_records(spark, tables), silver)
    summarised = jobs.summarise(spark, silver, gold, preview_rows=0)
    rows = [
        ("bronze_read", curated.rows["bronze_read"]),
        ("after_filter", curated.rows["after_filter"]),
        ("silver", curated.rows["silver"]),
        ("gold", summarised.rows["gold"]),
    ]
    return spark.createDataFrame(rows, "stage string, rows bigint")


def quarantine_incomplete_records(spark: SparkSession, tables: str) -> DataFrame:
    """Curates the archive, storing rows that lack country or type in a quarantine table
    from the same read of bronze, and returns the quarantine as stored."""
    base = fresh_location(spark, "curate")
    jobs.curate(landed_records(spark, tables), f"{base}/silver", quarantine_path=f"{base}/quarantine", validate=False)
    schema = StructType(list(LANDED_SCHEMA.fields)).add("reason", StringType())
    return read_table(spark, f"{base}/quarantine", schema)


def silver_file_layout(spark: SparkSession, tables: str) -> DataFrame:
    """Files and rows per country directory of stored silver, to check the write keeps few files per country."""
    path = _stored_silver(spark, tables)
    stored = spark.read.schema(BREWERIES.schema).parquet(path).select("country", F.col("_metadata.file_path").alias("file"))
    return stored.groupBy("country").agg(F.count_distinct("file").alias("files"), F.count(F.lit(1)).alias("rows"))


def overwrite_country_partitions(spark: SparkSession, tables: str) -> DataFrame:
    """Writes silver of the first run, overwrites it with silver of the last run, reads it back.

    Countries only the first run had must be gone: the overwrite replaces the
    whole table, not just the partitions the new content touches.
    """
    landed, runs = landed_records(spark, tables), harvest_runs(spark, tables)
    ends = runs_in_both(landed, runs).agg(
        F.min(F.struct(*RUN_ORDER)).getField("run_id").alias("first"),
        F.max(F.struct(*RUN_ORDER)).getField("run_id").alias("last"),
    ).first()
    path = fresh_location(spark, "silver")
    for run in (ends["first"], ends["last"]):
        jobs.curate(landed.where(F.col("run_id") == F.lit(run)), path, validate=False)
    return read_table(spark, path, BREWERIES.schema)


def country_partition_scan(spark: SparkSession, tables: str, country: str = "United States") -> DataFrame:
    """Reads one country's rows from stored silver; only that country's directory is scanned."""
    path = _stored_silver(spark, tables)
    return read_table(spark, path, BREWERIES.schema).where(F.col("country") == F.lit(country))


def scan_silver_any_format(spark: SparkSession, tables: str) -> DataFrame:
    """Stores silver as Parquet, ORC, JSON and CSV, reads each back with the fixed schema, tags the rows.

    Silver is curated once and stored as Parquet; the other formats are
    written from that stored copy, so the archive is read and deduplicated
    only once.
    """
    base = fresh_location(spark, "formats")
    jobs.curate(landed_records(spark, tables), f"{base}/parquet", validate=False)
    stored = read_table(spark, f"{base}/parquet", BREWERIES.schema)
    parts = []
    for fmt in FORMATS:
        path = f"{base}/{fmt}"
        if fmt != "parquet":
            write_table(stored.hint("rebalance", "country"), path, ("country",), fmt)
        parts.append(read_table(spark, path, BREWERIES.schema, fmt).select(F.lit(fmt).alias("format"), *RECORD_COLUMNS))
    return reduce(DataFrame.unionByName, parts)


def publish_checked_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Publishes each landed run's silver if it passes its checks; returns every run's verdict and the run readers see after it."""
    found = publishing.publish_checked_runs(landed_records(spark, tables), harvest_runs(spark, tables), fresh_location(spark, "published"))
    return found.select("run_id", "silver_rows", "truncated_files", "published", "current_run_id")


def extend_archive_from_log(spark: SparkSession, tables: str) -> DataFrame:
    """Adds logged pages that never reached the archive, and returns the added rows as stored."""
    additions = fresh_location(spark, "additions")
    archive.extend_archive(page_responses(spark, tables), landed_records(spark, tables), additions)
    return archive.read_additions(spark, additions)


def recycle_missing_countries(spark: SparkSession, tables: str) -> DataFrame:
    """Adds breweries without a country to silver where their place tells it; returns the added rows as stored."""
    lake = fresh_location(spark, "recycled")
    recycling.recycle_countries(landed_records(spark, tables), lake)
    return recycling.read_repaired(spark, lake)


def standardise_silver(spark: SparkSession, tables: str) -> DataFrame:
    """Stores silver with one spelling per country and brewery type; returns the gold table made from it."""
    lake = fresh_location(spark, "standardised")
    standardising.standardise(landed_records(spark, tables), lake)
    return standardising.read_gold(spark, lake)


STANDARDISED_GOLD_SQL = f"""
WITH stripped AS (
  SELECT regexp_replace(country, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g') AS spelling,
    nullif(lower(regexp_replace(brewery_type, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')), '') AS brewery_type
  FROM ({SILVER})
),
standards AS (
  SELECT lower(spelling) AS form, spelling AS country FROM stripped WHERE spelling <> '' GROUP BY spelling
  QUALIFY row_number() OVER (PARTITION BY lower(spelling) ORDER BY count(*) DESC, spelling) = 1
)
SELECT standards.country, brewery_type, count(*) AS count
FROM stripped LEFT JOIN standards ON form = lower(spelling) GROUP BY ALL"""


def compact_bronze_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Rewrites the archive by landing day in few files, without copies of rows; returns the counts per day."""
    return archive.compact_archive(landed_records(spark, tables), fresh_location(spark, "compacted"))


REPAIRED_COUNTRIES_SQL = f"""
WITH silver AS ({SILVER}),
lacking AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY {SURVIVOR_ORDER}) AS rn FROM landed_records
    WHERE id IS NOT NULL AND brewery_type IS NOT NULL AND country IS NULL AND id NOT IN (SELECT id FROM silver WHERE id IS NOT NULL)
  ) WHERE rn = 1
),
votes AS (
  SELECT state_province, city, country, count(*) AS n FROM silver
  WHERE state_province IS NOT NULL AND city IS NOT NULL AND country IS NOT NULL GROUP BY ALL
),
tops AS (
  SELECT state_province, city, max(country) AS top_country
  FROM (SELECT *, max(n) OVER (PARTITION BY state_province, city) AS most FROM votes) WHERE n = most
  GROUP BY state_province, city HAVING count(*) = 1
)
SELECT {", ".join("top_country AS country" if c == "country" else f"l.{c}" for c in RECORD_COLUMNS)}
FROM lacking l JOIN tops t ON t.state_province = l.state_province AND t.city = l.city"""

COMPACTED_DAYS_SQL = """
WITH kept AS (SELECT DISTINCT * FROM landed_records),
days AS (SELECT CAST(landed_at AS DATE) AS landed_on, count(*) AS old_rows FROM landed_records GROUP BY 1)
SELECT landed_on, count(DISTINCT (run_id, source_file, landed_at)) AS page_files, count(*) AS rows, any_value(old_rows) - count(*) AS copies_dropped
FROM kept JOIN days ON CAST(landed_at AS DATE) = landed_on GROUP BY landed_on"""

STAGE_COUNTS_SQL = f"""
WITH silver AS ({SILVER})
SELECT 'bronze_read' AS stage, count(*) AS rows FROM landed_records
UNION ALL SELECT 'after_filter', count(*) FROM landed_records WHERE country IS NOT NULL AND brewery_type IS NOT NULL
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'gold', count(*) FROM (SELECT DISTINCT country, brewery_type FROM silver)"""

SILVER_OF_LAST_RUN_SQL = f"""
WITH last_run AS (
  SELECT run_id FROM harvest_runs WHERE run_id IN (SELECT run_id FROM landed_records)
  ORDER BY scheduled_at DESC, run_id DESC LIMIT 1
),
src AS (SELECT * FROM landed_records WHERE run_id = (SELECT run_id FROM last_run))
{silver_of("src")}"""

SILVER_IN_EVERY_FORMAT_SQL = f"""
WITH silver AS ({SILVER})
SELECT f.format, silver.* FROM silver, (VALUES ('parquet'), ('orc'), ('json'), ('csv')) AS f(format)"""
