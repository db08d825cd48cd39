"""Breweries that silver drops for lack of a country, brought back where others at the same place agree on one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.operators import clean
from pagelake.plans.jobs import StageReport
from pagelake.sources import versions
from pagelake.sources.lake import shared_root
from pagelake.spec import BREWERIES, RECORD_COLUMNS

PLACE = ("state_province", "city")
_SILVER = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BREWERIES.schema.fields)


def leading_countries(silver: DataFrame) -> DataFrame:
    """The country that most silver rows at each place have; places where several lead are left out."""
    votes = silver.dropna(subset=[*PLACE, "country"]).groupBy(*PLACE, "country").agg(F.count(F.lit(1)).alias("votes"))
    # the last and the first country among those with most votes; they differ in a tie
    last, first = F.max(F.struct("votes", "country")), F.min(F.struct(-F.col("votes"), "country"))
    tops = votes.groupBy(*PLACE).agg(last["country"].alias("leading"), first["country"].alias("tied"))
    return tops.where("leading = tied").drop("tied")


def without_country(landed: DataFrame, silver: DataFrame) -> DataFrame:
    """One record per id that lacks a country in every otherwise complete row, chosen as silver chooses."""
    lacking = landed.where(F.col("id").isNotNull() & F.col("brewery_type").isNotNull() & F.col("country").isNull())
    lacking = lacking.join(silver.where(F.col("id").isNotNull()).select("id"), "id", "left_anti")
    return clean.dedupe(lacking.select(*RECORD_COLUMNS), BREWERIES.keys, BREWERIES.order_columns)


def recycle_countries(landed: DataFrame, lake: str) -> StageReport:
    """Stores silver, the repaired breweries and the quarantine of those that stay without a country.

    The silver that readers see is the curated one and the repaired rows together. All three are computed from
    ``landed``, so a repeated call changes nothing, and repaired rows do not help to repair others.
    """
    spark, version = landed.sparkSession, versions.new_version()
    shared_root(spark)
    silver = clean.curate(landed).checkpoint()
    candidates = without_country(landed, silver).join(leading_countries(silver), list(PLACE), "left").checkpoint()
    repaired = candidates.where(F.col("leading").isNotNull()).withColumn("country", F.col("leading")).select(*RECORD_COLUMNS)
    open_rows = candidates.where(F.col("leading").isNull()).select(*RECORD_COLUMNS)
    stored = {"repaired": repaired, "quarantine": open_rows, "silver": silver.unionByName(repaired)}
    for name, rows in stored.items():
        versions.write_version(rows, f"{lake}/{name}", version, ("country",) if name == "silver" else ())
    for name in stored:
        versions.publish(spark, f"{lake}/{name}", version)
    return StageReport("recycle", {name: rows.count() for name, rows in stored.items()})


def read_repaired(spark: SparkSession, lake: str) -> DataFrame:
    return versions.read_current(spark, f"{lake}/repaired", _SILVER)


def read_quarantine(spark: SparkSession, lake: str) -> DataFrame:
    return versions.read_current(spark, f"{lake}/quarantine", _SILVER)


def read_silver(spark: SparkSession, lake: str) -> DataFrame:
    return versions.read_current(spark, f"{lake}/silver", _SILVER)
