"""From the paginated service to gold in one call.

``api_to_gold`` fetches any number of listings at once and carries the complete
ones through bronze, silver and gold. Everything is written beside what readers see
and published at the end, listing by listing; a listing whose fetch broke
off leaves all three tables as they were, and is reported by an exception.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pagelake.functions.pages import END
from pagelake.operators import clean, responses as resp, summary
from pagelake.plans.jobs import StageReport, counted_write
from pagelake.sources import versions
from pagelake.sources.fetch import IncompleteListing, classified_fetch, fetch_pages
from pagelake.spec import BREWERIES

log = logging.getLogger(__name__)

#: A failed page is asked for this many times more.
RETRIES = 2
_BRONZE = "listing string, page int, body string"
_SILVER = "listing string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BREWERIES.schema.fields)
_GOLD = "listing string, country string, brewery_type string, count long"


def layers(lake: str) -> dict[str, str]:
    return {layer: f"{lake.rstrip('/')}/{layer}" for layer in ("bronze", "silver", "gold")}


def api_to_gold(spark: SparkSession, listings: Mapping[str, str], lake: str, **options: str) -> list[StageReport]:
    """Refreshes bronze, silver and gold of each listing (name to URL) and returns the row counts of every stage.

    ``options`` go to the paged source. A listing is complete if it ends on an
    end marker; only complete ones are landed, and each replaces its own rows only. If
    any is incomplete, ``IncompleteListing`` is raised once the others are
    published; it names each such listing with the page that failed and why.
    """
    names = spark.createDataFrame([(url, name) for name, url in listings.items()], "listing string, name string")
    pages = fetch_pages(spark, list(listings.values()), **{"retries": str(RETRIES), **options})
    table, cut, answers = classified_fetch(pages)
    ended = cut.where(F.col("end_reason") == F.lit(END))
    complete = ended.join(names, F.col("run_id") == F.col("listing")).select("run_id", "name").checkpoint()
    reports = [StageReport("fetch", {"listings": len(listings), "complete": complete.count(), "pages": pages.count()})]
    if reports[0].rows["complete"]:
        accepted = resp.with_bodies(resp.accepted(table, ended), answers).join(complete, "run_id")
        reports += _carry(spark, accepted.withColumn("listing", F.col("name")), complete, layers(lake))
    for report in reports:
        log.info("%s: %s", report.stage, report.rows)
    broken = cut.where(F.col("end_reason") != F.lit(END)).join(names, F.col("run_id") == F.col("listing"))
    # one short line for each listing asked for
    failed = [f"{r['name']}: page {r['cutoff_page']} is {r['end_reason']}" for r in broken.orderBy("name").toLocalIterator()]
    if failed:
        raise IncompleteListing("; ".join(failed))
    return reports


def _carry(spark: SparkSession, pages: DataFrame, complete: DataFrame, paths: Mapping[str, str]) -> list[StageReport]:
    """Writes bronze, silver and gold of the given pages as one version each, and publishes all three.

    The listings share the files of a version, so that files do not multiply with listings and pages.
    """
    version = versions.new_version()
    landed, kept, counted = Observation("landed"), Observation("kept"), Observation("counted")
    rows = F.count(F.lit(1))
    with counted_write(spark):
        observed = pages.observe(landed, rows.alias("pages"), F.sum("records").alias("records"))
        versions.write_version(observed.select("listing", "page", "body"), paths["bronze"], version)

        bronze = spark.read.schema(_BRONZE).parquet(versions.version_path(paths["bronze"], version))
        silver = clean.curate(resp.page_records(bronze, keep=("listing",)), by=["listing"]).observe(kept, rows.alias("silver"))
        versions.write_version(silver, paths["silver"], version, ("country",))

        stored = spark.read.schema(_SILVER).parquet(versions.version_path(paths["silver"], version))
        gold = summary.gold(stored, by=["listing"]).observe(counted, rows.alias("gold"))
        versions.write_version(gold, paths["gold"], version)
    entries = complete.select(F.col("name").alias("entry"))
    for layer in ("bronze", "silver", "gold"):
        versions.publish(spark, paths[layer], version, entries)
    return [StageReport(stage, {k: int(v or 0) for k, v in seen.get.items()}) for stage, seen in (("ingest", landed), ("curate", kept), ("summarise", counted))]


def read_bronze(spark: SparkSession, lake: str) -> DataFrame:
    """The published pages of every listing, their text as the service sent it."""
    return versions.read_entries(spark, layers(lake)["bronze"], _BRONZE, "listing")


def read_silver(spark: SparkSession, lake: str) -> DataFrame:
    """The published silver of every listing, with the listing's name in front."""
    return versions.read_entries(spark, layers(lake)["silver"], _SILVER, "listing")


def read_gold(spark: SparkSession, lake: str) -> DataFrame:
    """The published gold of every listing: listing, country, brewery_type and count."""
    return versions.read_entries(spark, layers(lake)["gold"], _GOLD, "listing")
