"""Physical plans of the core jobs: no Python in the hot path, pruned scans, few shuffles."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from pagelake.operators import clean, responses as resp, runs as run_ops, summary
from pagelake.plans import jobs
from pagelake.sources.storage import read_table
from pagelake.sources.tables import harvest_runs, landed_records
from pagelake.spec import BREWERIES
from pagelake.streaming import bronze


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_curate_and_gold_stay_in_the_jvm(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    text = plan(summary.gold(clean.curate(landed_records(spark, tables))))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert text.count("Exchange hashpartitioning") == 2
    assert "partial_min" in text and "partial_count" in text


def test_summarise_reads_one_column_and_shuffles_once(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    silver = os.path.join(scratch, "silver")
    jobs.curate(landed_records(spark, tables), silver)
    gold = summary.gold(read_table(spark, silver, BREWERIES.schema, columns=list(BREWERIES.group_by)))
    text = plan(gold)
    assert "ReadSchema: struct<brewery_type:string>" in text
    assert text.count("Exchange") == 1


def test_required_filter_reaches_the_scan(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    text = plan(clean.require(landed_records(spark, tables), BREWERIES.required))
    assert "PushedFilters: [IsNotNull(country), IsNotNull(brewery_type)]" in text


def test_change_feed_moves_each_record_once(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    text = plan(run_ops.change_feed(landed_records(spark, tables), harvest_runs(spark, tables)))
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*\bid#", text)) == 1


def first_aggregate(df) -> str:
    """The operator that sees the rows as they are read: SortAggregate sorts them whole, HashAggregate does not."""
    return re.findall(r"(\w+Aggregate)\(", plan(df))[-1]


def test_latest_records_are_chosen_without_sorting_every_row(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    latest = run_ops.latest_valid_rows(landed_records(spark, tables).withColumn("scheduled_at", F.col("landed_at")))
    assert first_aggregate(latest) == "HashAggregate"


def test_streamed_records_are_not_sorted_whole(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    assert first_aggregate(bronze.distinct_records(landed_records(spark, tables))) == "HashAggregate"


def test_history_moves_unchanged_records_once(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    history = run_ops.version_history(run_ops.run_versions(landed_records(spark, tables), harvest_runs(spark, tables)))
    assert first_aggregate(history) == "HashAggregate"
    assert len(re.findall(r"Exchange hashpartitioning\(id#\d+, \d+\)", plan(history))) == 1


def test_a_body_is_parsed_for_its_length_only_once(spark):
    log = spark.createDataFrame([(1, 1, 1, 1, 200, "[1]")], "response_id long, run_id long, page int, attempt int, http_status int, body string")
    plan = resp.latest_attempts(log.repartition(2))._jdf.queryExecution().optimizedPlan().toString()
    # the length takes two calls, and telling an end marker from an error takes one
    assert plan.count("json_array_length(") <= 3
