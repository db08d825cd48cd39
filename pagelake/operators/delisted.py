"""Breweries that the service no longer lists, told apart from ones that a broken-off run missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagelake.functions.pages import DATA, END, parse_records
from pagelake.operators import responses as resp
from pagelake.operators.runs import RUN_ORDER


def complete_runs(pages: DataFrame) -> DataFrame:
    """run_id of the logged runs that saw the whole listing: data pages from 1 on, then an end, and no data after it.

    ``pages`` is the log's page table.
    """
    last = pages.where(F.col("kind") == F.lit(DATA)).groupBy("run_id").agg(F.max("page").alias("last_page"))
    ended = resp.cutoffs(pages).where((F.col("end_reason") == F.lit(END)) & (F.col("cutoff_page") > 1))
    return ended.join(last, "run_id").where(F.col("last_page") < F.col("cutoff_page")).select("run_id")


def delisted(landed: DataFrame, responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Per id that complete runs after its last listing lack: that last run, its time, and how many complete runs followed.

    A run lists an id if it landed it or any of its data pages holds it. Only complete runs count as missing an id.
    """
    pages = resp.page_table(responses)
    whole = complete_runs(pages).withColumn("complete", F.lit(1))
    # one row per run, so that a single ordered pass stays small; ids are never joined with runs they miss
    later = Window.orderBy(F.desc("scheduled_at"), F.desc("run_id")).rowsBetween(Window.unboundedPreceding, -1)
    followed = runs.select(*RUN_ORDER).join(whole, "run_id", "left")
    followed = followed.select(*RUN_ORDER, F.coalesce(F.sum("complete").over(later), F.lit(0)).alias("missed_runs"))

    logged = resp.with_bodies(pages.where(F.col("kind") == F.lit(DATA)), responses)
    logged = logged.select("run_id", F.inline(parse_records("body", resp.ID_ONLY)))
    listed = landed.select("run_id", "id").unionByName(logged).where(F.col("id").isNotNull()).distinct()
    last = listed.join(followed, "run_id").groupBy("id").agg(F.max(F.struct(*RUN_ORDER, "missed_runs")).alias("last"))
    return last.where("last.missed_runs > 0").select(
        "id", F.col("last.run_id").alias("last_run_id"), F.col("last.scheduled_at").alias("last_seen"), "last.missed_runs"
    )
