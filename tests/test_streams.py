"""Streams stopped and restarted from their checkpoint end equal to the batch results.

Landed rows are made up for the test; each file lands after the one before.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from pagelake.operators import clean, responses as resp, summary
from pagelake.operators.runs import latest_valid_records
from pagelake.plans import merging
from pagelake.plans.jobs import read_gold
from pagelake.sources.storage import read_table
from pagelake.spec import BREWERIES, RECORD_COLUMNS
from pagelake.streaming import bronze, pages

T0 = dt.datetime(2026, 3, 1, 6, 0)


def landed_row(id_, name, kind, country, run_id, page, hours, lon=None):
    record = {c: None for c in RECORD_COLUMNS}
    record.update(id=id_, name=name, brewery_type=kind, country=country, longitude=lon)
    return (*record.values(), f"breweries_page_{page}.json", page, run_id, T0 + dt.timedelta(hours=hours))


BATCHES = [
    [landed_row("a", "Alder", "micro", "Chile", 1, 1, 0), landed_row("b", "Birch", "bar", " Peru", 1, 1, 0),
     landed_row(None, "Nameless", "bar", "Peru", 1, 2, 0.5), landed_row("c", "Cedar", None, "Peru", 1, 2, 0.5)],
    [landed_row("a", "Alder", "closed", "Chile", 2, 1, 24), landed_row("b", "Birch B", "bar", "Peru", 2, 1, 24),
     landed_row("d", "Dogwood", "nano", "  ", 2, 1, 24), landed_row("d", "Dogwood", "nano", "  ", 2, 1, 24)],
    # A file of run 1 landed at hour 2 but stored after run 2's files.
    [landed_row("a", "Aardvark", "micro", "Chile", 1, 3, 2), landed_row("e", "Elm", "large", "Chile", 1, 3, 2)],
]


def land(spark, folder, batch, index):
    spark.createDataFrame(batch, bronze.LANDED_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"{index:03d}"))


def all_rows(spark):
    return spark.createDataFrame([r for b in BATCHES for r in b], bronze.LANDED_SCHEMA)


def test_silver_and_gold_survive_a_restart(spark, scratch):
    source, ck = os.path.join(scratch, "in"), os.path.join(scratch, "ck")
    silver, gold = os.path.join(scratch, "silver"), os.path.join(scratch, "gold")
    land(spark, source, BATCHES[0], 0)
    land(spark, source, BATCHES[1], 1)
    bronze.curate_stream(bronze.read_landed(spark, source + "/*", 1), silver, ck, gold).awaitTermination()
    land(spark, source, BATCHES[2], 2)
    bronze.curate_stream(bronze.read_landed(spark, source + "/*", 1), silver, ck, gold).awaitTermination()

    expected = clean.curate(all_rows(spark))
    got = read_table(spark, silver, BREWERIES.schema)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert [r.name for r in got.where(F.col("id") == "a").collect()] == ["Aardvark"]
    expected_gold = summary.gold(expected)
    got_gold = read_gold(spark, gold)
    assert got_gold.exceptAll(expected_gold).count() == 0 and expected_gold.exceptAll(got_gold).count() == 0


def test_latest_version_upsert_ignores_late_files_of_older_runs(spark, scratch):
    source, ck, silver = os.path.join(scratch, "in"), os.path.join(scratch, "ck"), os.path.join(scratch, "silver")
    runs = spark.createDataFrame([(1, T0), (2, T0 + dt.timedelta(days=1))], "run_id bigint, scheduled_at timestamp")
    for i, batch in enumerate(BATCHES):
        land(spark, source, batch, i)
    bronze.upsert_latest_stream(bronze.read_landed(spark, source + "/*", 1), runs, silver, ck).awaitTermination()
    got = merging.read_silver(spark, silver)
    expected = latest_valid_records(all_rows(spark), runs)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert {r.id: r.name for r in got.collect()}["a"] == "Alder"


def test_hourly_counts_count_late_files(spark, scratch):
    source, ck, updates = os.path.join(scratch, "in"), os.path.join(scratch, "ck"), os.path.join(scratch, "hourly")
    for i, batch in enumerate(BATCHES):
        land(spark, source, batch, i)
    bronze.hourly_counts_stream(bronze.read_landed(spark, source + "/*", 1), updates, ck).awaitTermination()
    rows = bronze.hourly_counts(spark, updates).collect()
    got = sorted(((r.window_start, r.country or "", r.rows) for r in rows))
    assert got == [
        (T0, "Chile", 1), (T0, "Peru", 3), (T0 + dt.timedelta(hours=2), "Chile", 2),
        (T0 + dt.timedelta(hours=24), "", 2), (T0 + dt.timedelta(hours=24), "Chile", 1),
        (T0 + dt.timedelta(hours=24), "Peru", 1),
    ]


def test_late_retry_extends_the_accepted_pages(spark, scratch):
    source, ck, out = os.path.join(scratch, "in"), os.path.join(scratch, "ck"), os.path.join(scratch, "out")
    body = json.dumps([{"id": "x"}, {"id": "y"}])
    lines = [
        [(1, 7, 1, 1, T0, T0, 200, "application/json", body), (2, 7, 2, 1, T0, None, None, None, None),
         (3, 7, 3, 1, T0, T0, 200, "application/json", body)],
        [(3, 7, 3, 1, T0, T0, 200, "application/json", body), (4, 7, 4, 1, T0, T0, 200, "application/json", "[]")],
        [(5, 7, 2, 2, T0, T0, 200, "application/json", body)],
    ]
    for i, batch in enumerate(lines):
        spark.createDataFrame(batch, pages.RESPONSE_SCHEMA).coalesce(1).write.parquet(os.path.join(source, f"{i:03d}"))
        pages.accept_pages_stream(pages.read_responses(spark, source + "/*", 1), out, ck).awaitTermination()
        if i == 0:
            assert sorted(tuple(r) for r in pages.accepted_pages(spark, out).collect()) == [(7, 1, 2)]
    got = sorted(tuple(r) for r in pages.accepted_pages(spark, out).collect())
    everything = spark.createDataFrame([line for batch in lines for line in batch], pages.RESPONSE_SCHEMA)
    expected = sorted(tuple(r) for r in resp.accepted_pages(everything).select("run_id", "page", "records").collect())
    assert got == expected == [(7, 1, 2), (7, 2, 2), (7, 3, 2)]
