"""Readers for the harvest's own tables, stored as Parquet under one folder.

* ``landed_records`` - the bronze archive, one row per record element of each
  landed page file, with the file name, page, run and landing time;
* ``page_responses`` - the HTTP response log of the harvest, one row per request;
* ``harvest_runs``   - the scheduler's record of each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def landed_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_records")


def page_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_responses")


def harvest_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "harvest_runs")
