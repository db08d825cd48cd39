"""Upkeep of the bronze archive: adding what only the response log has, and rewriting many small files as few large ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.functions.pages import parse_records
from pagelake.operators import responses as resp
from pagelake.sources import versions
from pagelake.sources.lake import shared_root
from pagelake.spec import LANDED_SCHEMA, RECORD_COLUMNS


def _columns() -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LANDED_SCHEMA.fields)


# ---------------------------------------------------------------- adding logged pages


def logged_records(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """The rows that landing the given log pages (run_id, page, response_id) would have put into the archive."""
    answers = responses.select("response_id", "body", F.coalesce("received_at", "requested_at").alias("landed_at"))
    whole = pages.select("run_id", "page", "response_id").join(answers, "response_id").dropDuplicates(["response_id"])
    records = whole.select("run_id", "page", "landed_at", F.inline(parse_records("body")))
    file = F.concat(F.lit("breweries_page_"), F.col("page"), F.lit(".json"))
    return records.select(*RECORD_COLUMNS, file.alias("source_file"), "page", "run_id", "landed_at")


def extend_archive(responses: DataFrame, archive: DataFrame, root: str) -> int:
    """Adds the accepted pages of the response log that neither the archive nor an earlier call holds; returns their number.

    The added rows are stored under ``root``, beside the archive, whose own rows are never touched. The log there
    has one line for each run and page, written once all rows are stored: a repeated call adds
    nothing, and a stopped one leaves nothing that readers see.
    """
    spark = responses.sparkSession
    shared_root(spark)
    entry = F.concat_ws("/", "run_id", "page")
    held = archive.select("run_id", "page").distinct()
    pages = resp.accepted_pages(responses).join(held, ["run_id", "page"], "left_anti").withColumn("entry", entry)
    pages = pages.join(versions.published_log(spark, root).select("entry"), "entry", "left_anti").checkpoint()
    if pages.isEmpty():
        return 0
    version = versions.new_version()
    versions.write_version(logged_records(responses, pages), root, version)
    versions.publish(spark, root, version, pages.select("entry"))
    return pages.count()


def read_additions(spark: SparkSession, root: str) -> DataFrame:
    """All rows added so far, in the archive's columns; the archive and these together are the extended archive."""
    return versions.read_published(spark, root, _columns())


# ---------------------------------------------------------------- compaction


class LostRecords(RuntimeError):
    """A rewritten archive does not hold exactly the rows of the old one."""


def utc_day(moment: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / 86_400_000_000).cast("int"))


def _row_hash(columns: list[str]) -> Column:
    """A row's hash; hashing skips nulls, so their places are hashed too."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(38,0)")


def compact_archive(archive: DataFrame, root: str) -> DataFrame:
    """Rewrites the archive by landing day in few files, one of each group of equal rows, and returns the counts per day.

    The rewritten rows are checked against the old ones, day by day, before readers are switched to them:
    ``LostRecords`` is raised if any row is missing, changed or still repeated. The old files stay, so a stopped
    rewrite loses nothing. Files hold about ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` each.
    """
    spark = archive.sparkSession
    columns = [f.name for f in LANDED_SCHEMA.fields]
    dated = archive.select(*columns, utc_day("landed_at").alias("landed_on"))
    version = versions.new_version()
    versions.write_version(dated.distinct(), root, version, ("landed_on",))

    stored = spark.read.schema(f"{_columns()}, landed_on date").parquet(versions.version_path(root, version))
    row = _row_hash(columns)
    before = dated.groupBy("landed_on").agg(F.count(F.lit(1)).alias("old_rows"), F.count_distinct(row).alias("different"), F.sum_distinct(row).alias("old_sum"))
    files = F.count_distinct(F.struct("run_id", "source_file", "landed_at")).alias("page_files")
    after = stored.groupBy("landed_on").agg(files, F.count(F.lit(1)).alias("rows"), F.sum(row).alias("sum"))
    days = before.join(after, "landed_on", "full").checkpoint()
    same = F.col("rows").eqNullSafe(F.col("different")) & F.col("sum").eqNullSafe(F.col("old_sum"))
    if wrong := days.where(~same).first():
        raise LostRecords(f"{wrong['landed_on']}: {wrong['rows']} rows rewritten, {wrong['different']} expected")
    versions.publish(spark, root, version)
    return days.select("landed_on", "page_files", "rows", (F.col("old_rows") - F.col("rows")).alias("copies_dropped"))


def read_compacted(spark: SparkSession, root: str) -> DataFrame:
    """The archive as last rewritten."""
    return versions.read_current(spark, root, _columns())
