"""Silver rules on a small hand-made bronze folder with one edge case per record.

Every record below is made up for the test.
"""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from pagelake.operators import clean, summary
from pagelake.operators.responses import coerce_number
from pagelake.plans import jobs
from pagelake.sources.storage import read_table, scan_pages
from pagelake.spec import BREWERIES

PAGE_1 = [
    {"id": "a1", "name": "Alder", "brewery_type": "micro", "address_1": "1 Mill Rd", "address_2": None,
     "address_3": None, "city": "Bend", "state_province": "Oregon", "postal_code": "97701",
     "country": "United States", "longitude": -121.3, "latitude": 44.05, "phone": "5550100",
     "website_url": "http://alder.example.com", "state": "Oregon", "street": "1 Mill Rd"},
    {"id": "a2", "name": "Birch", "brewery_type": "micro", "country": " United States"},
    {"id": "a3", "name": "Cedar", "brewery_type": "bar", "country": None},
    {"id": "a4", "name": "Dogwood", "country": "Ireland"},
    {"id": "a5", "name": "Elm", "brewery_type": "large", "country": "Ireland"},
    {"id": "a6", "name": "Fir A", "brewery_type": "nano", "country": "Poland"},
]
PAGE_2 = [
    {"id": "a5", "name": "Elm", "brewery_type": "large", "country": "Ireland"},
    {"id": "a6", "name": "Fir B", "brewery_type": "closed", "country": "Poland"},
    {"id": "a3", "name": "Cedar", "brewery_type": "brewpub", "country": "Ireland"},
    {"id": None, "name": "Ginkgo", "brewery_type": "bar", "country": "France"},
    {"name": "Hazel", "brewery_type": "bar", "country": "France"},
    {"id": "a7", "name": "Ivy", "brewery_type": "micro", "country": "  "},
]
PAGE_3_TEXT = (
    '[{"id":"a8","name":"Juniper","brewery_type":"micro","country":"\\u00d6sterreich","longitude":"16.37","latitude":"48.21"},'
    '{"id":"a9","name":null,"brewery_type":"Micro","country":"United States","postal_code":97702,"rating":5},'
    '{"id":"a10","name":"Larch","brewery_type":"micro","country":"\\tUnited States"}]'
)
# A page file cut off in the middle, as a crashed writer leaves it.
PAGE_4_TEXT = '[{"id":"a11","name":"Maple","brewery_type":"micro","country":"Ireland"},{"id":'


@pytest.fixture(scope="module")
def bronze_dir(tmp_path_factory):
    root = tmp_path_factory.mktemp("bronze")
    texts = [json.dumps(PAGE_1), json.dumps(PAGE_2), PAGE_3_TEXT, PAGE_4_TEXT]
    for page, text in enumerate(texts, start=1):
        folder = root / f"page={page}"
        folder.mkdir()
        (folder / "part-00000.txt").write_text(text + "\n", encoding="utf-8")
    return str(root)


def test_silver_and_gold_follow_the_rules(spark, bronze_dir, scratch):
    bronze = scan_pages(spark, bronze_dir)
    silver_path, gold_path = os.path.join(scratch, "silver"), os.path.join(scratch, "gold")
    curated = jobs.curate(bronze, silver_path)
    assert curated.rows == {"bronze_read": 16, "after_filter": 13, "silver": 10}
    summarised = jobs.summarise(spark, silver_path, gold_path)
    assert summarised.rows == {"silver_read": 10, "gold": 9}

    silver = {r["id"]: r for r in read_table(spark, silver_path, BREWERIES.schema).collect()}
    assert silver["a6"]["name"] == "Fir A" and silver["a6"]["brewery_type"] == "nano"
    assert silver["a3"]["brewery_type"] == "brewpub" and silver["a3"]["country"] == "Ireland"
    assert silver[None]["name"] == "Ginkgo"
    assert silver["a7"]["country"] is None
    assert silver["a8"]["longitude"] is None and silver["a8"]["country"] == "Österreich"
    assert silver["a9"]["postal_code"] == "97702" and silver["a9"]["name"] is None
    assert silver["a10"]["country"] == "\tUnited States"
    assert silver["a2"]["country"] == "United States"
    assert "a4" not in silver and "a11" not in silver

    gold = {(r["country"], r["brewery_type"]): r["count"] for r in jobs.read_gold(spark, gold_path).collect()}
    assert gold == {
        ("United States", "micro"): 2,
        ("United States", "Micro"): 1,
        ("\tUnited States", "micro"): 1,
        ("Ireland", "large"): 1,
        ("Ireland", "brewpub"): 1,
        ("Poland", "nano"): 1,
        ("France", "bar"): 1,
        ("Österreich", "micro"): 1,
        (None, "micro"): 1,
    }
    assert [tuple(r) for r in summarised.preview][-1] == (None, "micro", 1)


def test_truncated_file_gives_one_all_null_row(spark, bronze_dir):
    page_4 = scan_pages(spark, bronze_dir).where(F.col("page") == 4).collect()
    assert len(page_4) == 1
    assert all(page_4[0][c] is None for c in BREWERIES.columns)


def test_failfast_mode_raises_on_the_truncated_file(spark, bronze_dir):
    with pytest.raises(Exception):
        scan_pages(spark, bronze_dir, mode="FAILFAST").collect()


def test_opt_in_coercion_keeps_quoted_coordinates(spark):
    df = spark.createDataFrame(
        [(None, "16.37"), (1.5, "1.5"), (None, " -2 "), (None, "abc"), (None, "1e5"), (None, None)],
        "typed double, text string",
    )
    got = [r[0] for r in df.select(coerce_number(F.col("typed"), F.col("text"))).collect()]
    assert got == [16.37, 1.5, -2.0, None, None, None]


def test_empty_bronze_gives_empty_tables(spark, scratch):
    silver_path, gold_path = os.path.join(scratch, "silver"), os.path.join(scratch, "gold")
    report = jobs.curate(spark.createDataFrame([], BREWERIES.schema), silver_path)
    assert report.rows == {"bronze_read": 0, "after_filter": 0, "silver": 0}
    assert jobs.summarise(spark, silver_path, gold_path).rows == {"silver_read": 0, "gold": 0}
    assert jobs.read_gold(spark, gold_path).count() == 0


def test_filter_keeps_nan_and_blank_values(spark):
    rows = [("x", "n", "micro", "  "), ("y", "n", "micro", None), ("z", "n", None, "Chile")]
    df = spark.createDataFrame(rows, "id string, name string, brewery_type string, country string")
    kept = clean.require(df, ["country", "brewery_type"])
    assert [r["id"] for r in kept.collect()] == ["x"]


def test_gold_counts_sum_to_silver(spark, bronze_dir):
    silver = clean.curate(scan_pages(spark, bronze_dir))
    gold = summary.gold(silver)
    assert gold.agg(F.sum("count")).first()[0] == silver.count()


def test_scan_with_coercion_keeps_quoted_coordinates(spark, bronze_dir):
    rows = {r["id"]: r for r in scan_pages(spark, bronze_dir, coerce=True).collect()}
    assert (rows["a8"]["longitude"], rows["a8"]["latitude"]) == (16.37, 48.21)
    assert (rows["a1"]["longitude"], rows["a1"]["latitude"]) == (-121.3, 44.05)
    assert rows["a2"]["longitude"] is None


def test_quarantine_is_written_from_the_same_read(spark, bronze_dir, scratch):
    from pagelake.spec import LANDED_SCHEMA

    bronze = scan_pages(spark, bronze_dir).withColumn("source_file", F.lit("f")).withColumn("run_id", F.lit(1).cast("bigint"))
    bronze = bronze.withColumn("landed_at", F.current_timestamp()).select(*LANDED_SCHEMA.fieldNames())
    quarantine_path = os.path.join(scratch, "quarantine")
    report = jobs.curate(bronze, os.path.join(scratch, "silver"), quarantine_path=quarantine_path)
    stored = spark.read.parquet(quarantine_path)
    reasons = sorted((r["id"], r["reason"]) for r in stored.collect() if r["id"] is not None)
    assert reasons == [("a3", "country"), ("a4", "brewery_type")]
    assert stored.count() + report.rows["after_filter"] == report.rows["bronze_read"]
