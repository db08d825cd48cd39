"""Silver with one spelling per country and brewery type, so that gold does not split a group over padded or lower-case spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.functions.text import blank_to_null, strip_unicode_space
from pagelake.operators import clean, summary
from pagelake.plans.jobs import StageReport
from pagelake.sources import versions
from pagelake.sources.lake import shared_root
from pagelake.spec import BREWERIES, RECORD_COLUMNS

GOLD = "country string, brewery_type string, count long"
SPELLINGS = "field string, spelling string, standard string, rows long"


def form(column: str) -> Column:
    """What all spellings of a value have in common: no outer white space, lower case; NULL if nothing is left."""
    return blank_to_null(F.lower(strip_unicode_space(column)))


def standard_countries(silver: DataFrame) -> DataFrame:
    """form and ``standard``: the spelling most rows of that form have, without outer white space; the smallest in a tie."""
    spelled = silver.select(form("country").alias("form"), strip_unicode_space("country").alias("spelling")).where(F.col("form").isNotNull())
    votes = spelled.groupBy("form", "spelling").agg(F.count(F.lit(1)).alias("votes"))
    return votes.groupBy("form").agg(F.min(F.struct(-F.col("votes"), "spelling"))["spelling"].alias("standard"))


def standardised(silver: DataFrame) -> DataFrame:
    """Silver with standard countries and types, the spellings they replace beside them as ``old_country`` and ``old_brewery_type``.

    Values of white space alone become NULL; accents and names in other languages stay apart.
    Doing it again changes nothing.
    """
    named = silver.withColumn("form", form("country")).join(standard_countries(silver), "form", "left")
    named = named.withColumns({"old_country": F.col("country"), "old_brewery_type": F.col("brewery_type")})
    return named.withColumns({"country": F.col("standard"), "brewery_type": form("brewery_type")}).drop("form", "standard")


def replaced_spellings(changed: DataFrame) -> DataFrame:
    """Each spelling that ``standardised`` replaced, by field, with its standard and the rows that had it."""
    fields = [F.struct(F.lit(c).alias("field"), F.col(f"old_{c}").alias("spelling"), F.col(c).alias("standard")) for c in ("country", "brewery_type")]
    pairs = changed.select(F.explode(F.array(*fields)).alias("pair")).select("pair.*")
    return summary.count_by(pairs.where(~F.col("spelling").eqNullSafe(F.col("standard"))), ["field", "spelling", "standard"], "rows")


def standardise(landed: DataFrame, lake: str) -> StageReport:
    """Stores standardised silver by country, gold from it, and the table of replaced spellings.

    Readers see the new tables only once all three are written.
    """
    spark, version = landed.sparkSession, versions.new_version()
    shared_root(spark)
    changed = standardised(clean.curate(landed).checkpoint()).checkpoint()
    stored = {"silver": changed.select(*RECORD_COLUMNS), "gold": summary.gold(changed), "spellings": replaced_spellings(changed)}
    for name, rows in stored.items():
        versions.write_version(rows, f"{lake}/{name}", version, ("country",) if name == "silver" else ())
    for name in stored:
        versions.publish(spark, f"{lake}/{name}", version)
    return StageReport("standardise", {"silver": changed.count(), "gold": read_gold(spark, lake).count(), "spellings": read_spellings(spark, lake).count()})


def read_silver(spark: SparkSession, lake: str) -> DataFrame:
    return versions.read_current(spark, f"{lake}/silver", BREWERIES.schema)


def read_gold(spark: SparkSession, lake: str) -> DataFrame:
    return versions.read_current(spark, f"{lake}/gold", GOLD)


def read_spellings(spark: SparkSession, lake: str) -> DataFrame:
    return versions.read_current(spark, f"{lake}/spellings", SPELLINGS)
