"""Reports across the harvest runs of the bronze archive and the scheduler record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.operators import runs as ops
from pagelake.operators.delisted import delisted
from pagelake.plans import merging
from pagelake.plans.jobs import gold_per_run_from_archive
from pagelake.plans.sql import RECORD_LIST, silver_of
from pagelake.spec import RECORD_COLUMNS
from pagelake.sources.lake import fresh_location
from pagelake.sources.tables import harvest_runs, landed_records, page_responses

# Runs in both tables, numbered in run order, with the run before each.
_ORDERED_RUNS_SQL = """
ordered AS (
  SELECT run_id, scheduled_at, lag(run_id) OVER (ORDER BY scheduled_at, run_id) AS prev_run_id
  FROM harvest_runs WHERE run_id IN (SELECT run_id FROM landed_records)
)"""


def brewery_churn_between_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Per run after the first: ids landed, added and removed relative to the run before."""
    return ops.churn(landed_records(spark, tables), harvest_runs(spark, tables))


def delisted_breweries(spark: SparkSession, tables: str) -> DataFrame:
    """Breweries that at least one complete run after their last listing no longer had."""
    return delisted(landed_records(spark, tables), page_responses(spark, tables), harvest_runs(spark, tables))


CHURN_SQL = f"""
WITH {_ORDERED_RUNS_SQL},
sets AS (SELECT DISTINCT run_id, id FROM landed_records WHERE id IS NOT NULL),
sizes AS (SELECT run_id, count(*) AS n FROM sets GROUP BY run_id),
common AS (
  SELECT o.run_id, count(*) AS n FROM ordered o
  JOIN sets a ON a.run_id = o.run_id JOIN sets b ON b.run_id = o.prev_run_id AND b.id = a.id
  GROUP BY o.run_id
)
SELECT o.run_id, o.prev_run_id AS previous_run_id, coalesce(s.n, 0) AS ids,
       coalesce(s.n, 0) - coalesce(c.n, 0) AS added, coalesce(p.n, 0) - coalesce(c.n, 0) AS removed
FROM ordered o LEFT JOIN sizes s ON s.run_id = o.run_id LEFT JOIN sizes p ON p.run_id = o.prev_run_id
LEFT JOIN common c ON c.run_id = o.run_id
WHERE o.prev_run_id IS NOT NULL"""


def type_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """How often breweries change type from one of their runs to the next, per (from, to)."""
    return ops.type_transitions(landed_records(spark, tables), harvest_runs(spark, tables))


TYPE_TRANSITIONS_SQL = """
WITH per_run AS (
  SELECT l.id, l.run_id, h.scheduled_at, min(l.brewery_type) AS t
  FROM landed_records l JOIN harvest_runs h USING (run_id)
  WHERE l.id IS NOT NULL AND l.brewery_type IS NOT NULL GROUP BY l.id, l.run_id, h.scheduled_at
),
steps AS (
  SELECT id, lag(t) OVER (PARTITION BY id ORDER BY scheduled_at, run_id) AS from_type, t AS to_type FROM per_run
)
SELECT from_type, to_type, count(*) AS transitions, count(DISTINCT id) AS breweries
FROM steps WHERE from_type IS NOT NULL AND from_type <> to_type GROUP BY from_type, to_type"""


def first_last_seen(spark: SparkSession, tables: str) -> DataFrame:
    """Per id: first and last run landing it, how many runs did, and its landed rows."""
    return ops.first_last_seen(landed_records(spark, tables), harvest_runs(spark, tables))


FIRST_LAST_SEEN_SQL = """
SELECT l.id, min(h.scheduled_at) AS first_seen, max(h.scheduled_at) AS last_seen,
       count(DISTINCT h.run_id) AS runs, count(*) AS rows
FROM landed_records l LEFT JOIN harvest_runs h USING (run_id)
WHERE l.id IS NOT NULL GROUP BY l.id"""


def stale_bronze_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Page files an accumulating bronze folder still holds from runs before the last one."""
    return ops.stale_files(landed_records(spark, tables), harvest_runs(spark, tables))


STALE_PAGES_SQL = """
WITH both_runs AS (SELECT run_id, scheduled_at FROM harvest_runs WHERE run_id IN (SELECT run_id FROM landed_records)),
files AS (
  SELECT l.source_file, l.run_id, b.scheduled_at, min(l.page) AS page, count(*) AS rows
  FROM landed_records l JOIN both_runs b USING (run_id) GROUP BY l.source_file, l.run_id, b.scheduled_at
),
writer AS (
  SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY scheduled_at DESC, run_id DESC) AS rn FROM files
),
last_run AS (SELECT run_id FROM both_runs ORDER BY scheduled_at DESC, run_id DESC LIMIT 1)
SELECT source_file, page, run_id AS writer_run_id, rows FROM writer
WHERE rn = 1 AND run_id <> (SELECT run_id FROM last_run)"""


def late_landed_files(spark: SparkSession, tables: str) -> DataFrame:
    """Files landed more than an hour after their run started, and how many later-started runs' files beat them."""
    return ops.late_files(landed_records(spark, tables), harvest_runs(spark, tables))


LATE_FILES_SQL = """
WITH files AS (
  SELECT DISTINCT l.run_id, l.source_file, l.landed_at, h.started_at
  FROM landed_records l JOIN harvest_runs h USING (run_id) WHERE h.started_at IS NOT NULL
)
SELECT f.run_id, f.source_file, f.landed_at,
       (epoch_us(f.landed_at) - epoch_us(f.started_at)) / 60000000.0 AS delay_minutes,
       (SELECT count(*) FROM files g WHERE g.run_id <> f.run_id AND g.started_at > f.started_at
                                     AND g.landed_at < f.landed_at) AS later_files
FROM files f WHERE f.landed_at > f.started_at + INTERVAL 1 HOUR"""


def interrupted_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Runs that did not finish cleanly, with how much reached the log and the archive."""
    return ops.interrupted(harvest_runs(spark, tables), page_responses(spark, tables), landed_records(spark, tables))


INTERRUPTED_RUNS_SQL = """
SELECT h.run_id, h.state, h.scheduled_at, h.started_at,
       coalesce((SELECT count(DISTINCT page) FROM page_responses p WHERE p.run_id = h.run_id), 0) AS logged_pages,
       coalesce((SELECT count(*) FROM landed_records l WHERE l.run_id = h.run_id), 0) AS landed_rows,
       coalesce((SELECT count(DISTINCT source_file) FROM landed_records l WHERE l.run_id = h.run_id), 0) AS landed_files
FROM harvest_runs h
WHERE h.finished_at IS NULL OR h.state IS NULL OR h.state <> 'success'"""


def brewery_history(spark: SparkSession, tables: str) -> DataFrame:
    """Each brewery's versions across runs: one row per stretch of runs with an unchanged record."""
    root = fresh_location(spark, "history")
    merging.update_history(landed_records(spark, tables), harvest_runs(spark, tables), root)
    return merging.read_history(spark, root)


def silver_change_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Per run: the ids its silver inserts, updates or deletes relative to the previous run's silver."""
    return ops.change_feed(landed_records(spark, tables), harvest_runs(spark, tables))


def incremental_silver_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Per id, the complete record from the latest run that landed one, with that run's id."""
    root = fresh_location(spark, "silver")
    merging.update_silver(landed_records(spark, tables), harvest_runs(spark, tables), root)
    return merging.read_silver(spark, root)


LATEST_VALID_RECORD_SQL = f"""
SELECT id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code,
       nullif(trim(country, ' '), '') AS country, longitude, latitude, phone, website_url, state, street, run_id
FROM (
  SELECT l.*, row_number() OVER (
    PARTITION BY l.id ORDER BY h.scheduled_at DESC, l.run_id DESC, l.page ASC,
      {", ".join("l." + c + " NULLS LAST" for c in RECORD_LIST.split(", "))}) AS rn
  FROM landed_records l JOIN harvest_runs h USING (run_id)
  WHERE l.id IS NOT NULL AND l.country IS NOT NULL AND l.brewery_type IS NOT NULL
) ranked WHERE rn = 1"""


def undo_bad_run(spark: SparkSession, tables: str) -> DataFrame:
    """Takes the latest landed run back out of the merged silver; returns the breweries restored or removed by that."""
    landed, runs, root = landed_records(spark, tables), harvest_runs(spark, tables), fresh_location(spark, "silver")
    merging.update_silver(landed, runs, root)
    latest = ops.runs_in_both(landed, runs).orderBy(*[F.desc(c) for c in ops.RUN_ORDER]).first()["run_id"]
    return merging.undo_run(landed, runs, root, latest)


UNDONE_RUN_SQL = f"""
WITH last_run AS (
  SELECT run_id FROM harvest_runs WHERE run_id IN (SELECT run_id FROM landed_records)
  ORDER BY scheduled_at DESC, run_id DESC LIMIT 1
),
other_runs AS (SELECT * FROM landed_records WHERE run_id <> (SELECT run_id FROM last_run)),
merged AS ({LATEST_VALID_RECORD_SQL}),
without AS ({LATEST_VALID_RECORD_SQL.replace("FROM landed_records", "FROM other_runs")})
SELECT merged.id, CASE WHEN without.id IS NULL THEN 'removed' ELSE 'restored' END AS change, without.run_id,
       {", ".join("without." + c for c in RECORD_COLUMNS if c != "id")}
FROM merged LEFT JOIN without ON merged.id = without.id WHERE merged.run_id = (SELECT run_id FROM last_run)"""


def gold_history_from_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Gold of every run in the archive, each run's rows curated on their own."""
    return gold_per_run_from_archive(landed_records(spark, tables))


GOLD_PER_ARCHIVED_RUN_SQL = f"""
WITH silver AS ({silver_of("landed_records", "run_id")})
SELECT run_id, country, brewery_type, count(*) AS count FROM silver GROUP BY run_id, country, brewery_type"""


_VALUES = RECORD_COLUMNS[1:]
_VALUE_STRUCT = "struct_pack(" + ", ".join(_VALUES) + ")"

VERSION_STRETCHES_SQL = f"""
WITH v AS (
  SELECT * FROM (
    SELECT l.*, h.scheduled_at,
           row_number() OVER (PARTITION BY l.id, l.run_id ORDER BY {", ".join("l." + c + " NULLS LAST" for c in _VALUES)}) AS rn
    FROM landed_records l JOIN harvest_runs h USING (run_id) WHERE l.id IS NOT NULL
  ) WHERE rn = 1
),
m AS (
  SELECT *, CASE WHEN lag({_VALUE_STRUCT}) OVER (PARTITION BY id ORDER BY scheduled_at, run_id)
                      IS NOT DISTINCT FROM {_VALUE_STRUCT} THEN 0 ELSE 1 END AS new
  FROM v
),
s AS (SELECT *, sum(new) OVER (PARTITION BY id ORDER BY scheduled_at, run_id ROWS UNBOUNDED PRECEDING) AS stretch FROM m),
g AS (
  SELECT id, stretch, {", ".join(f"min({c}) AS {c}" for c in _VALUES)}, min(scheduled_at) AS valid_from, count(*) AS runs
  FROM s GROUP BY id, stretch
)
SELECT id, {", ".join(_VALUES)}, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY stretch) AS valid_to, runs
FROM g"""

_C = ", ".join(f"c.{v}" for v in _VALUES)
_P = ", ".join(f"p.{v}" for v in _VALUES)

SILVER_CHANGES_SQL = f"""
WITH {_ORDERED_RUNS_SQL},
silver AS ({silver_of("landed_records", "run_id")}),
cur AS (SELECT s.* FROM silver s JOIN ordered o USING (run_id) WHERE o.prev_run_id IS NOT NULL AND s.id IS NOT NULL),
prv AS (SELECT o.run_id, s.* EXCLUDE (run_id) FROM silver s JOIN ordered o ON s.run_id = o.prev_run_id WHERE s.id IS NOT NULL)
SELECT coalesce(c.run_id, p.run_id) AS run_id,
       CASE WHEN p.id IS NULL THEN 'insert' WHEN c.id IS NULL THEN 'delete' ELSE 'update' END AS change,
       coalesce(c.id, p.id) AS id,
       {", ".join(f"CASE WHEN c.id IS NOT NULL THEN c.{v} ELSE p.{v} END AS {v}" for v in _VALUES)}
FROM cur c FULL JOIN prv p ON c.run_id = p.run_id AND c.id = p.id
WHERE p.id IS NULL OR c.id IS NULL OR struct_pack({_C}) IS DISTINCT FROM struct_pack({_P})"""


def silver_freshness_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Per country, the share of breweries whose latest valid record comes from the last landed run."""
    return ops.freshness_by_country(landed_records(spark, tables), harvest_runs(spark, tables))


FRESHNESS_SQL = f"""
WITH latest AS ({LATEST_VALID_RECORD_SQL}),
last_run AS (
  SELECT run_id FROM harvest_runs WHERE run_id IN (SELECT run_id FROM landed_records)
  ORDER BY scheduled_at DESC, run_id DESC LIMIT 1
)
SELECT country, count(*) AS breweries,
       count(*) FILTER (WHERE run_id = (SELECT run_id FROM last_run)) AS from_last_run,
       CAST(count(*) FILTER (WHERE run_id = (SELECT run_id FROM last_run)) AS DOUBLE) / count(*) AS share
FROM latest GROUP BY country"""
