"""The pipeline's jobs: ingest, curate, summarise, and the refreshes built from them.

Each job takes its inputs and output locations as arguments, does one pass
over its input, writes its table, and returns the row counts it observed on
that same pass (``Observation`` metrics are collected with the write, not by
extra count actions).
"""

from __future__ import annotations

import json
import logging
from contextlib import contextmanager
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagelake.functions.pages import ERROR
from pagelake.operators import clean, responses as resp, summary
from pagelake.operators.quality import quarantine
from pagelake.sources import versions
from pagelake.sources.storage import (
    exists,
    land_pages,
    read_if_exists,
    read_page_texts,
    read_table,
    scan_pages,
    write_table,
)
from pagelake.spec import BREWERIES, TableSpec

log = logging.getLogger(__name__)

GOLD_SCHEMA = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "country", "type": "string", "nullable": True, "metadata": {}},
            {"name": "brewery_type", "type": "string", "nullable": True, "metadata": {}},
            {"name": "count", "type": "long", "nullable": True, "metadata": {}},
        ],
    }
)


class PageError(RuntimeError):
    """A run's page sequence ends on an error, so its bronze would be incomplete."""


@dataclass
class StageReport:
    """Row counts a job observed, by name, in the order they were taken."""

    stage: str
    rows: dict[str, int] = field(default_factory=dict)
    preview: list = field(default_factory=list)


def _observed(obs: Observation) -> dict[str, int]:
    return {k: int(v or 0) for k, v in obs.get.items()}


# Optimizer rules that replace a plan over empty input by an empty relation,
# dropping the nodes that collect observed metrics with it.
_EMPTY_RELATION_RULES = {
    "spark.sql.optimizer.excludedRules": "org.apache.spark.sql.catalyst.optimizer.PropagateEmptyRelation",
    "spark.sql.adaptive.optimizer.excludedRules": "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation",
}


@contextmanager
def counted_write(spark: SparkSession):
    """Keeps observed row counts available when a stage's input is empty.

    The rules are excluded only while the block runs; the session's settings
    are restored afterwards.
    """
    saved = {key: spark.conf.get(key, None) for key in _EMPTY_RELATION_RULES}
    try:
        for key, rule in _EMPTY_RELATION_RULES.items():
            current = saved[key]
            spark.conf.set(key, f"{current},{rule}" if current else rule)
        yield
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# ---------------------------------------------------------------- ingest


def ingest(
    responses: DataFrame,
    bronze_path: str,
    on_error: str = "raise",
    partition_by: Sequence[str] = ("run_id", "page"),
) -> StageReport:
    """Lands each run's accepted pages as raw page files.

    With ``run_id`` among the partition columns, the pages of the runs in ``responses`` are
    replaced and other runs' pages stay; a page that such a run no longer has becomes a blank
    file, which readers skip. Otherwise the whole folder is replaced.
    ``on_error="raise"`` fails before anything is written when a run's page
    sequence ends on an error; ``"stop"`` keeps the pages before it.
    """
    if on_error not in ("raise", "stop"):
        raise ValueError("on_error must be 'raise' or 'stop'")
    latest = resp.page_table(responses)
    cut = resp.cutoffs(latest)
    if on_error == "raise":
        failed = [r["run_id"] for r in cut.where(F.col("end_reason") == F.lit(ERROR)).select("run_id").limit(10).collect()]
        if failed:
            raise PageError(f"page sequence ends on an error in runs {failed}")
    obs = Observation("ingest")
    pages = resp.with_bodies(resp.accepted(latest, cut), responses).observe(
        obs, F.count(F.lit(1)).alias("pages"), F.coalesce(F.sum("records"), F.lit(0)).alias("records")
    )
    by_run = "run_id" in partition_by and exists(responses.sparkSession, bronze_path)
    if by_run:
        stored = read_page_texts(responses.sparkSession, bronze_path, "run_id long, page int").select("run_id", "page")
        ours = stored.join(responses.select("run_id").distinct(), "run_id", "left_semi")
        gone = ours.join(resp.accepted(latest, cut), ["run_id", "page"], "left_anti").checkpoint()
        pages = pages.select(*partition_by, "body").unionByName(gone.select(*partition_by, F.lit("").alias("body")))
    with counted_write(responses.sparkSession):
        land_pages(pages, bronze_path, partition_by, dynamic=by_run)
        return StageReport("ingest", _observed(obs))


# ---------------------------------------------------------------- curate


def curate(
    bronze: DataFrame,
    silver_path: str,
    spec: TableSpec = BREWERIES,
    fmt: str = "parquet",
    quarantine_path: str | None = None,
    validate: bool = True,
) -> StageReport:
    """Bronze records to silver, stored partitioned by country, replacing the old silver.

    Reports rows read, rows kept by the required-column filter and rows
    written. The write is rebalanced on the partition columns: few files per
    country directory, while adaptive execution splits a dominant country
    over several tasks instead of one.

    With ``quarantine_path`` the rows lacking a required column are also
    stored there, whole and with the reason, from the same read of bronze:
    the scanned rows are kept on the executors' disks for the two writes.
    """
    spark = bronze.sparkSession
    read_obs, kept_obs, out_obs = Observation("read"), Observation("kept"), Observation("written")
    kept_rows = None
    if quarantine_path is not None:
        kept_rows = bronze.persist(StorageLevel.DISK_ONLY)
        write_table(quarantine(kept_rows, spec), quarantine_path)
        bronze = kept_rows
    try:
        source = bronze.select(*spec.columns).observe(read_obs, F.count(F.lit(1)).alias("bronze_read"))
        kept = clean.require(source, spec.required).observe(kept_obs, F.count(F.lit(1)).alias("after_filter"))
        survivors = clean.dedupe(kept, spec.keys, spec.order_columns)
        silver = clean.trim_columns(survivors, spec.trimmed).select(*spec.columns)
        counted = silver.observe(
            out_obs,
            F.count(F.lit(1)).alias("silver"),
            F.count(F.when(F.col(spec.required[-1]).isNull(), 1)).alias("missing_required"),
        )
        with counted_write(spark):
            write_table(counted.hint("rebalance", *spec.partition_by), silver_path, spec.partition_by, fmt)
            rows = {**_observed(read_obs), **_observed(kept_obs), **_observed(out_obs)}
    finally:
        if kept_rows is not None:
            kept_rows.unpersist()
    if rows.pop("missing_required"):
        raise ValueError("silver holds rows without a required column")
    if validate:
        stored = read_table(spark, silver_path, spec.schema, fmt, list(spec.keys))
        repeated = stored.groupBy(*spec.keys).count().where(F.col("count") > 1).limit(1).count()
        if repeated:
            raise ValueError("silver holds a key more than once")
    return StageReport("curate", rows)


def curate_pages(spark: SparkSession, bronze_path: str, silver_path: str, **kw) -> StageReport:
    """Curates a folder of landed page files."""
    return curate(scan_pages(spark, bronze_path), silver_path, **kw)


# ---------------------------------------------------------------- summarise


def summarise(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    spec: TableSpec = BREWERIES,
    fmt: str = "parquet",
    preview_rows: int = 20,
) -> StageReport:
    """Counts silver rows per gold group and stores them as the gold table.

    Only the grouping columns are read (the partition column comes from the
    directory names). Gold holds one row per group, so it is written as one
    file; the final aggregation that feeds it sees only the per-task partial
    counts. The preview is read from the written gold table, not recomputed.
    """
    read_obs, gold_obs = Observation("silver_read"), Observation("gold")
    silver = read_table(spark, silver_path, spec.schema, fmt, list(spec.group_by)).observe(
        read_obs, F.count(F.lit(1)).alias("silver_read")
    )
    gold = summary.gold(silver, spec).observe(gold_obs, F.count(F.lit(1)).alias("gold"))
    with counted_write(spark):
        write_table(gold.coalesce(1), gold_path)
        report = StageReport("summarise", {**_observed(read_obs), **_observed(gold_obs)})
    if preview_rows:
        stored = spark.read.schema(GOLD_SCHEMA).parquet(gold_path)
        order = [F.col(c).asc_nulls_last() for c in spec.group_by]
        report.preview = stored.orderBy(*order).limit(preview_rows).collect()
        for row in report.preview:
            log.info("gold %s", row)
    return report


# ---------------------------------------------------------------- refresh


@dataclass
class RefreshReport:
    run_id: int
    began_at: str
    stages: list[StageReport]
    bronze: str
    silver: str
    gold: str


def default_run(responses: DataFrame) -> int:
    """The greatest run_id of the response log (a one-row aggregate)."""
    return responses.agg(F.max("run_id")).first()[0]


def lake_paths(lake: str) -> dict[str, str]:
    root = lake.rstrip("/")
    return {"bronze": f"{root}/bronze", "silver": f"{root}/silver", "gold": f"{root}/gold", "progress": f"{root}/_progress"}


STAGES = ("ingest", "curate", "summarise")

_PROGRESS = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "run_id", "type": "long", "nullable": True, "metadata": {}},
            {"name": "stage", "type": "string", "nullable": True, "metadata": {}},
            {"name": "rows", "type": "string", "nullable": True, "metadata": {}},
        ],
    }
)


def log_lines(responses: DataFrame) -> str:
    """A fingerprint of a run's distinct log lines, to notice when later lines change the run."""
    line = F.xxhash64("response_id", "page", "attempt", "http_status", "body")
    return str(responses.agg(F.sum_distinct(line.cast("decimal(38,0)"))).first()[0])


def finished_stages(spark: SparkSession, progress: str, run_id: int, lines: str | None = None) -> list[str]:
    """Stages finished for the run, in order; none if they were computed from other log lines."""
    done = read_if_exists(spark, progress, _PROGRESS, "json")
    if done is None:
        return []
    names = {r["stage"]: r["rows"] for r in done.where(F.col("run_id") == F.lit(run_id)).collect()}
    if lines is not None and names.get("input", lines) != lines:
        return []
    finished = []
    for stage in STAGES:
        if stage not in names:
            break
        finished.append(stage)
    return finished


def record_progress(spark: SparkSession, progress: str, run_id: int, stages: list[StageReport], lines: str | None = None) -> None:
    rows = [(run_id, s.stage, json.dumps(s.rows)) for s in stages]
    if lines is not None:
        rows.append((run_id, "input", lines))
    write_table(spark.createDataFrame(rows, _PROGRESS).coalesce(1), progress, fmt="json")


def refresh(
    responses: DataFrame,
    lake: str,
    run_id: int | None = None,
    on_error: str = "stop",
    resume: bool = True,
) -> RefreshReport:
    """Ingest, curate and summarise one harvest run into ``lake``'s bronze, silver and gold.

    Each stage replaces its folder whole, so whatever an earlier attempt left
    there (stale pages, vanished countries, old gold files) is gone once the
    stage has run. Progress counts only for the log lines it was computed from. After each stage a progress record is written; with
    ``resume`` a rerun skips the stages already finished for the same run and
    begins at the first unfinished one. A stage's folder is written only by
    that stage, so a finished stage's output is complete.
    """
    spark = responses.sparkSession
    run_id = default_run(responses) if run_id is None else run_id
    paths = lake_paths(lake)
    one = responses.where(F.col("run_id") == F.lit(run_id))
    lines = log_lines(one)
    done = finished_stages(spark, paths["progress"], run_id, lines) if resume else []
    began = STAGES[len(done)] if len(done) < len(STAGES) else "done"
    reports: list[StageReport] = [StageReport(s) for s in done]
    if "ingest" not in done:
        # whatever the record says is outdated once bronze is being replaced
        record_progress(spark, paths["progress"], run_id, [], lines)
        reports.append(ingest(one, paths["bronze"], on_error, partition_by=("page",)))
        record_progress(spark, paths["progress"], run_id, reports, lines)
    if "curate" not in done:
        bronze = scan_pages(spark, paths["bronze"]) if exists(spark, paths["bronze"]) else spark.createDataFrame([], BREWERIES.schema)
        reports.append(curate(bronze, paths["silver"]))
        record_progress(spark, paths["progress"], run_id, reports, lines)
    if "summarise" not in done:
        reports.append(summarise(spark, paths["silver"], paths["gold"]))
        record_progress(spark, paths["progress"], run_id, reports, lines)
    return RefreshReport(run_id, began, reports, paths["bronze"], paths["silver"], paths["gold"])


def read_gold(spark: SparkSession, gold_path: str) -> DataFrame:
    return spark.read.schema(GOLD_SCHEMA).parquet(gold_path)


# ---------------------------------------------------------------- per-run gold


def gold_per_run_from_responses(responses: DataFrame) -> DataFrame:
    """Gold of every run refreshed on its own, computed for all runs in one pass."""
    return gold_per_run_from_pages(resp.accepted_pages(responses, keep_body=True))


def gold_per_run_from_pages(pages: DataFrame) -> DataFrame:
    """Gold of every run from its accepted pages (run_id, body)."""
    records = resp.page_records(pages, keep=("run_id",))
    silver = clean.curate(records, by=["run_id"])
    return summary.gold(silver, by=["run_id"])


def gold_per_run_from_archive(landed: DataFrame) -> DataFrame:
    """Gold of each run's landed rows taken alone."""
    return summary.gold(clean.curate(landed, by=["run_id"]), by=["run_id"])


_GOLD_OF_RUN = "run_id long, country string, brewery_type string, count long"


def write_gold_per_run(gold: DataFrame, runs: DataFrame, path: str) -> None:
    """Stores the gold of ``runs`` (a column run_id); other runs keep theirs, and a run without gold loses what it had."""
    version = versions.new_version()
    versions.write_version(gold, path, version, ("run_id",))
    versions.publish(gold.sparkSession, path, version, runs.select(F.col("run_id").alias("entry")).distinct())


def read_gold_per_run(spark: SparkSession, path: str) -> DataFrame:
    return versions.read_entries(spark, path, _GOLD_OF_RUN, "run_id")


def refresh_runs(responses: DataFrame, path: str, run_ids: Sequence[int] | None = None) -> None:
    """Backfills per-run gold for ``run_ids`` (all logged runs by default), leaving other runs' gold alone."""
    if run_ids is not None:
        responses = responses.where(F.col("run_id").isin(list(run_ids)))
    write_gold_per_run(gold_per_run_from_responses(responses), responses, path)
