"""Silver that readers only see after its run passed the checks.

The runs are judged in their order, because a run is compared with the last
one published before it. The silver of a batch of runs is stored together, partitioned by country, so that its
files do not multiply with the runs. One line in the log
makes a batch's verdicts count and switches readers at the same moment. So a truncated or
partial load never replaces good silver, and a stopped job changes nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.operators import clean
from pagelake.operators.runs import RUN_ORDER
from pagelake.sources import versions
from pagelake.sources.lake import shared_root
from pagelake.spec import BREWERIES, RECORD_COLUMNS

log = logging.getLogger(__name__)

#: A run must keep at least this share, in percent, of the rows of the run published before it.
KEPT_PERCENT = 90
_VERDICT = "run_id long, silver_rows long, truncated_files long, published boolean, current_run_id long, failed_check string, place long"
_SILVER = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BREWERIES.schema.fields)


def run_checks(landed: DataFrame, runs: DataFrame, silver: DataFrame) -> DataFrame:
    """Per run in both tables: its place in the order of runs, its silver rows and its truncated files."""
    truncated = F.coalesce(*[F.col(c).cast("string") for c in RECORD_COLUMNS]).isNull()
    files = landed.groupBy("run_id").agg(F.count_distinct(F.when(truncated, F.col("source_file"))).alias("truncated_files"))
    sizes = silver.groupBy("run_id").agg(F.count(F.lit(1)).alias("silver_rows"))
    known = files.join(runs.select(*RUN_ORDER), "run_id").join(sizes, "run_id", "left")
    return known.select(*RUN_ORDER, F.coalesce("silver_rows", F.lit(0)).alias("silver_rows"), "truncated_files")


def judged(checks: DataFrame, kept_percent: int, current: int | None, size: int | None, place: int) -> DataFrame:
    """Every run's verdict, given the run published at the outset, the size of its silver and the number of earlier verdicts.

    A verdict depends on the one before it, so the rows, one for each run, pass
    through one task, which remembers only the last published run.
    """

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, last_size, number = current, size, place
        for batch in batches:
            rows = []
            for run, silver, truncated in zip(batch["run_id"], batch["silver_rows"], batch["truncated_files"]):
                failed = None
                if truncated:
                    failed = f"{truncated} truncated files"
                elif not silver:
                    failed = "no silver rows"
                elif last is not None and 100 * silver < kept_percent * last_size:
                    failed = f"{silver} silver rows, less than {kept_percent}% of the {last_size} in run {last}"
                else:
                    last, last_size = run, silver
                rows.append((run, silver, truncated, failed is None, last, failed, number))
                number += 1
            found = pd.DataFrame(rows, columns=[x.split()[0] for x in _VERDICT.split(", ")])
            yield found.astype({"current_run_id": "Int64"})

    ordered = checks.repartition(1).sortWithinPartitions("scheduled_at", "run_id")
    return ordered.select("run_id", "silver_rows", "truncated_files").mapInPandas(judge, _VERDICT)


def publish_checked_runs(
    landed: DataFrame, runs: DataFrame, root: str, kept_percent: int = KEPT_PERCENT, alert: Callable[[str], None] = log.error
) -> DataFrame:
    """Curates the runs that were not judged before and publishes those that pass; returns the verdicts on all runs.

    A run fails if it has a truncated file, no silver, or less than ``kept_percent`` of the silver rows
    of the last published run. ``alert`` is called for each failed run with the check that it failed.
    Runs are judged in the order of their schedule; one that lands after later ones were judged comes after them.
    """
    spark = landed.sparkSession
    shared_root(spark)
    past = verdicts(spark, root)
    fresh = landed.select("run_id").distinct().join(past.select("run_id"), "run_id", "left_anti")
    fresh = fresh.join(runs.select("run_id"), "run_id", "left_semi").checkpoint()
    if fresh.isEmpty():
        return past
    # one id for each run, far fewer than rows
    new, version = landed.join(F.broadcast(fresh), "run_id"), versions.new_version()
    versions.write_version(clean.curate(new, by=["run_id"]), root, version, ("country",))
    stored = spark.read.schema(f"run_id long, {_SILVER}").parquet(versions.version_path(root, version))

    current = published_run(spark, root)
    size = past.where(F.col("run_id") == F.lit(current)).first()["silver_rows"] if current is not None else None
    found = judged(run_checks(new, runs, stored), kept_percent, current, size, past.count())
    versions.write_version(found, f"{root}/verdicts", version)
    versions.publish(spark, root, version, spark.createDataFrame([(version,)], "entry string"))
    judged_now = spark.read.schema(_VERDICT).parquet(versions.version_path(f"{root}/verdicts", version))
    for row in judged_now.where(~F.col("published")).orderBy("place").toLocalIterator():
        alert(f"run {row['run_id']} is not published: {row['failed_check']}")
    return verdicts(spark, root)


def verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every run judged so far, with the run that readers saw afterwards."""
    return _versioned_verdicts(spark, root).drop("version")


def _versioned_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdicts with the version that holds each run's silver."""
    return versions.read_versions(spark, f"{root}/verdicts", _VERDICT, versions.published_versions(spark, root))


def published_run(spark: SparkSession, root: str) -> int | None:
    """The run whose silver readers see."""
    return verdicts(spark, root).agg(F.max_by("current_run_id", "place")).first()[0]


def read_silver(spark: SparkSession, root: str) -> DataFrame:
    """The published silver."""
    run = published_run(spark, root)
    holding = [r["version"] for r in _versioned_verdicts(spark, root).where(F.col("run_id") == F.lit(run)).select("version").collect()]
    stored = versions.read_versions(spark, root, f"run_id long, {_SILVER}", holding)
    return stored.where(F.col("run_id") == F.lit(run)).select(*RECORD_COLUMNS)
