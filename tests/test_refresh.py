"""Full refreshes: each stage replaces its folder, and a rerun resumes where an attempt stopped.

Responses are made up for the test.
"""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from pagelake.operators import clean, responses as resp, summary
from pagelake.plans import jobs
from pagelake.sources.storage import read_page_texts

SCHEMA = "response_id bigint, run_id bigint, page int, attempt int, http_status int, body string"


def page(prefix, n, country):
    return json.dumps([{"id": f"{prefix}{i}", "name": "n", "brewery_type": "micro", "country": country} for i in range(n)])


def log(spark):
    rows = [
        (1, 1, 1, 1, 200, page("a", 3, "Chile")), (2, 1, 2, 1, 200, page("b", 3, "Peru")),
        (3, 1, 3, 1, 200, page("c", 2, "Bolivia")), (4, 1, 4, 1, 200, "[]"),
        (5, 2, 1, 1, 200, page("a", 3, "Chile")), (6, 2, 2, 1, 200, page("b", 2, " Peru")), (7, 2, 3, 1, 200, "[]"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def expected_gold(spark, responses, run):
    one = responses.where(F.col("run_id") == run)
    records = resp.page_records(resp.accepted_pages(one, keep_body=True))
    return summary.gold(clean.curate(records))


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_replaces_every_layer(spark, scratch):
    responses, lake = log(spark), os.path.join(scratch, "lake")
    first = jobs.refresh(responses, lake, run_id=1)
    assert first.began_at == "ingest"
    second = jobs.refresh(responses, lake, run_id=2)
    assert second.began_at == "ingest"
    assert sorted(r.page for r in read_page_texts(spark, second.bronze).collect()) == [1, 2]
    assert [d for d in sorted(os.listdir(second.silver)) if d.startswith("country=")] == ["country=Chile", "country=Peru"]
    assert same(jobs.read_gold(spark, second.gold), expected_gold(spark, responses, 2))
    counts = {s.stage: s.rows for s in second.stages}
    assert counts["ingest"] == {"pages": 2, "records": 5}
    assert counts["curate"] == {"bronze_read": 5, "after_filter": 5, "silver": 5}
    assert counts["summarise"] == {"silver_read": 5, "gold": 2}


def test_rerun_resumes_after_the_last_finished_stage(spark, scratch):
    responses, lake = log(spark), os.path.join(scratch, "lake")
    paths = jobs.lake_paths(lake)
    done = [jobs.ingest(responses.where(F.col("run_id") == 2), paths["bronze"], "stop", partition_by=("page",))]
    jobs.record_progress(spark, paths["progress"], 2, done)
    # What a curate stopped midway leaves: a country directory that does not belong to the run.
    spark.createDataFrame([("z", "Nowhere")], "id string, country string").write.partitionBy("country").parquet(paths["silver"])
    resumed = jobs.refresh(responses, lake, run_id=2)
    assert resumed.began_at == "curate"
    assert "country=Nowhere" not in os.listdir(paths["silver"])
    assert same(jobs.read_gold(spark, resumed.gold), expected_gold(spark, responses, 2))
    assert jobs.refresh(responses, lake, run_id=2).began_at == "done"
    assert jobs.refresh(responses, lake, run_id=1).began_at == "ingest"


def test_progress_of_another_run_or_other_lines_is_not_trusted(spark, scratch):
    """The log lines are made up for this test."""
    def log(*rows):
        return spark.createDataFrame(
            [(i, run, page, 1, 200, body) for i, (run, page, body) in enumerate(rows)],
            "response_id long, run_id long, page int, attempt int, http_status int, body string",
        )

    one = '[{"id":"a","brewery_type":"micro","country":"Chile"}]'
    two = '[{"id":"b","brewery_type":"nano","country":"Peru"}]'
    first = log((1, 1, one), (1, 2, "[]"), (2, 1, two), (2, 2, "[]"))
    jobs.refresh(first, scratch, run_id=1)
    assert jobs.refresh(first, scratch, run_id=1).began_at == "done"
    more = log((1, 1, one), (1, 2, two), (1, 3, "[]"))
    assert jobs.refresh(more, scratch, run_id=1).began_at == "ingest"
    assert sum(r["count"] for r in jobs.read_gold(spark, jobs.lake_paths(scratch)["gold"]).collect()) == 2
    with pytest.raises(Exception):
        jobs.refresh(log((2, 1, "<html/>"), (2, 2, "x")), scratch, run_id=2, on_error="raise")
    assert jobs.refresh(more, scratch, run_id=1).began_at == "ingest"
