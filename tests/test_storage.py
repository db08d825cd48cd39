"""Storage round trips: every format returns silver exactly; overwrites replace whole tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pagelake.sources.storage import FORMATS, land_pages, read_page_texts, read_table, write_table
from pagelake.spec import BREWERIES, RECORD_COLUMNS

# Values chosen to trip up text formats; all made up for the test.
TRICKY = [
    ("t1", "Comma, Inc", "micro", "  padded  ", "", None, "Quote \"q\" town", "Line\nbreak", "\ttab", "Chile",
     -70.5, -33.25, "0123", "http://a.example.com/?a=1,2", "Región", "1 \"Main\" St"),
    ("t2", "", "nano", None, "", "x", "Zürich", "ZH", None, "Schweiz", 8.541694, 47.376887, "", None, "ZH", ""),
    ("t3", "Null name next", "bar", None, None, None, None, None, None, None, None, None, None, None, None, None),
    ("t4", "Slash", "bar", "a/b", None, None, "c", None, None, "\tUnited States", 1e-7, 12345678.125, None, None, None, None),
    ("t5", "Quote only \"", "bar", "\"", "\\", None, "München", None, "007", "Deutschland", 0.0, -0.5, None, None, None, None),
]


@pytest.mark.parametrize("fmt", FORMATS)
def test_formats_round_trip_exactly(spark, scratch, fmt):
    df = spark.createDataFrame(TRICKY, BREWERIES.schema)
    path = os.path.join(scratch, fmt)
    write_table(df, path, ("country",), fmt)
    back = read_table(spark, path, BREWERIES.schema, fmt)
    assert back.columns == list(RECORD_COLUMNS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_static_overwrite_removes_vanished_partitions(spark, scratch):
    path = os.path.join(scratch, "silver")
    rows = spark.createDataFrame(TRICKY, BREWERIES.schema)
    write_table(rows, path, ("country",))
    write_table(rows.where(F.col("country") == "Chile"), path, ("country",))
    back = read_table(spark, path, BREWERIES.schema)
    assert [r.country for r in back.collect()] == ["Chile"]
    assert [d for d in os.listdir(path) if d.startswith("country=")] == ["country=Chile"]


def test_dynamic_overwrite_keeps_other_partitions(spark, scratch):
    path = os.path.join(scratch, "gold_by_run")
    df = spark.createDataFrame([(1, "a", 1), (2, "b", 2)], "run_id bigint, k string, n bigint")
    write_table(df, path, ("run_id",))
    write_table(spark.createDataFrame([(2, "c", 3)], "run_id bigint, k string, n bigint"), path, ("run_id",), dynamic=True)
    back = sorted(tuple(r) for r in spark.read.parquet(path).select("run_id", "k", "n").collect())
    assert back == [(1, "a", 1), (2, "c", 3)]


def test_null_country_goes_to_the_default_partition(spark, scratch):
    path = os.path.join(scratch, "silver")
    write_table(spark.createDataFrame(TRICKY, BREWERIES.schema), path, ("country",))
    assert "country=__HIVE_DEFAULT_PARTITION__" in os.listdir(path)
    back = read_table(spark, path, BREWERIES.schema).where(F.col("id") == "t3").first()
    assert back.country is None


def test_partition_scan_reads_one_directory(spark, scratch):
    path = os.path.join(scratch, "silver")
    write_table(spark.createDataFrame(TRICKY, BREWERIES.schema), path, ("country",))
    scan = read_table(spark, path, BREWERIES.schema).where(F.col("country") == "Chile")
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(country" in plan and "Chile" in plan
    assert [r.id for r in scan.collect()] == ["t1"]


def test_a_new_page_folder_is_written_straight_from_the_tasks(spark, scratch):
    path = os.path.join(scratch, "bronze")
    bodies = {(1, 1): '[{"name": "Zürich\\n"}]', (1, 2): "[1]\n", (2, 1): "[2]"}  # made up for the test
    rows = spark.createDataFrame([(*key, body) for key, body in bodies.items()], "run_id long, page int, body string")
    land_pages(rows, path, ("run_id", "page"))
    files = [name for _, _, names in os.walk(path) for name in names]
    # Hadoop's writer would leave a checksum beside each file, and start processes for both
    assert len(files) == 3 and all(name.endswith(".txt") for name in files)
    assert {(r.run_id, r.page): r.body for r in read_page_texts(spark, path).collect()} == bodies
    assert os.listdir(scratch) == ["bronze"]
    land_pages(rows.where("run_id = 2"), path, ("run_id", "page"))
    assert [(r.run_id, r.page, r.body) for r in read_page_texts(spark, path).collect()] == [(2, 1, "[2]")]
