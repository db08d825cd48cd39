"""Fetched pages, classified like the response log, with each listing's accepted pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.operators import responses as resp
from pagelake.sources import rest
from pagelake.sources.lake import shared_root


class IncompleteListing(RuntimeError):
    """A listing ended on a page that failed or is missing, not on an end marker."""


def fetch_pages(spark: SparkSession, urls: list[str], **options: str) -> DataFrame:
    """Pages of each listing in ``urls`` fetched in parallel, one row per page.

    A remote read is not repeatable (and every read costs requests), so the
    fetched pages are checkpointed to the session's shared checkpoint folder
    once; everything derived from the result reads that copy.
    """
    shared_root(spark)
    rest.register(spark)
    reader = spark.read.format("paged_api").option("url", ",".join(urls))
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load().checkpoint(eager=True)


def classified_fetch(pages: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The page table, each listing's cut-off, and the answers with their bodies; ``run_id`` holds the listing."""
    answers = pages.select(
        F.col("listing").alias("run_id"), "page", "attempt",
        F.concat_ws(" ", "listing", "page", "attempt").alias("response_id"), "http_status", "body",
    )
    table = resp.page_table(answers)
    return table, resp.cutoffs(table), answers


def accepted_fetch(pages: DataFrame, on_error: str = "raise") -> DataFrame:
    """Each listing's accepted pages: page, attempts made, records and body, cut at the first non-data page.

    A listing cut off by a failed or missing page raises ``IncompleteListing``;
    with ``on_error="stop"`` it gives its first pages instead.
    """
    if on_error not in ("stop", "raise"):
        raise ValueError(f"on_error must be stop or raise, not {on_error!r}")
    table, cut, answers = classified_fetch(pages)
    if on_error == "raise" and (failed := cut.where(F.col("end_reason") != "end").first()):
        raise IncompleteListing(f"{failed['run_id']}: page {failed['cutoff_page']} is {failed['end_reason']}")
    accepted = resp.with_bodies(resp.accepted(table, cut), answers)
    return accepted.select(F.col("run_id").alias("listing"), "page", "attempt", "http_status", "records", "body")
