"""Silver and version history kept current by merging landed files as they arrive.

Both tables are stored in buckets of ids. A merge rewrites only the buckets that its files
have ids of, and readers switch to them in one step. A log names every merged file, so a file
that lands late, for a run merged long ago, is still merged. The log is written last: if a job stops before
that, the next one merges the same files again, which changes nothing.

Files of runs that the scheduler record does not have wait until it does. Rows without an id are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.operators.clean import trim_columns
from pagelake.operators.runs import RUN_ORDER, join_stretches, latest_valid_rows, run_versions, single_runs
from pagelake.sources import versions
from pagelake.sources.lake import shared_root
from pagelake.sources.storage import exists
from pagelake.spec import BREWERIES, RECORD_COLUMNS

#: Buckets of a new table; a bucket should hold a few GB at most. A stored table keeps the number it was made with.
BUCKETS = 64
_FILE = ["run_id", "source_file", "landed_at"]
_FILES = "run_id long, source_file string, landed_at timestamp"
_RECORD = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in BREWERIES.schema.fields)
_SILVER = f"{_RECORD}, run_id long, scheduled_at timestamp, page int, bucket string"
_HISTORY = f"{_RECORD}, valid_from timestamp, valid_to timestamp, runs long, last_at timestamp, last_run long, bucket string"


def _files_log(root: str) -> str:
    return f"{root.rstrip('/')}/merged_files"


def _undone_log(root: str) -> str:
    return f"{root.rstrip('/')}/undone_runs"


def _new_files(landed: DataFrame, runs: DataFrame, root: str) -> DataFrame:
    """The files not merged yet, but for those of undone runs. A file written anew counts as new, and so does one without a name or time."""
    shared_root(landed.sparkSession)
    files = landed.join(runs.select("run_id"), "run_id", "left_semi").select(*_FILE).distinct()
    if exists(landed.sparkSession, _undone_log(root)):
        files = files.join(landed.sparkSession.read.schema("run_id long").parquet(_undone_log(root)), "run_id", "left_anti").select(*_FILE)
    if exists(landed.sparkSession, _files_log(root)):
        files = files.join(landed.sparkSession.read.schema(_FILES).parquet(_files_log(root)), _FILE, "left_anti")
    return files.checkpoint()


def _rows_of(landed: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """The rows of new files. Runs that are new as a whole are told by their id; only rows of the others are matched file by file."""
    spark, new = landed.sparkSession, files.select("run_id").distinct()
    if not exists(spark, _files_log(root)):
        return landed.join(F.broadcast(new), "run_id", "left_semi")
    begun = new.join(spark.read.schema(_FILES).parquet(_files_log(root)).select("run_id"), "run_id", "left_semi").checkpoint()
    whole = landed.join(F.broadcast(new.join(begun, "run_id", "left_anti")), "run_id", "left_semi")
    if begun.isEmpty():
        return whole
    others = landed.join(F.broadcast(begun), "run_id", "left_semi")
    same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in _FILE]
    return whole.unionByName(others.join(files.toDF(*[f"_{name}" for name in _FILE]), same, "left_semi"))


def _bucket(spark: SparkSession, root: str, buckets: int) -> Column:
    stored = versions.current_versions(spark, root).first()
    number = int(stored["entry"].split("of")[1]) if stored else buckets
    return F.concat(F.pmod(F.xxhash64("id"), F.lit(number)).cast("string"), F.lit(f"of{number}"))


def _replace_buckets(rows: DataFrame, touched: DataFrame, root: str) -> None:
    version = versions.new_version()
    versions.write_version(rows, root, version, ("bucket",))
    versions.publish(rows.sparkSession, root, version, touched.select(F.col("bucket").alias("entry")))


def merge_latest(rows: DataFrame, runs: DataFrame, root: str, buckets: int = BUCKETS) -> None:
    """Merges landed rows into the silver stored under ``root``: per id, the complete record of the latest run stays.

    Rows may come in any order and more than once.
    """
    spark = rows.sparkSession
    shared_root(spark)
    bucket = _bucket(spark, root, buckets)
    new = latest_valid_rows(rows.join(runs.select(*RUN_ORDER), "run_id")).withColumn("bucket", bucket).checkpoint()
    touched = new.select("bucket").distinct().checkpoint()
    if touched.isEmpty():
        return
    stored = versions.read_entries(spark, root, _SILVER, "bucket").join(F.broadcast(touched), "bucket", "left_semi")
    _replace_buckets(latest_valid_rows(new.unionByName(stored)).withColumn("bucket", bucket), touched, root)


def update_silver(landed: DataFrame, runs: DataFrame, root: str, buckets: int = BUCKETS) -> int:
    """Merges the archive's new files into the stored silver; returns how many there were."""
    files = _new_files(landed, runs, root)
    count = files.count()
    if count:
        merge_latest(_rows_of(landed, files, root), runs, root, buckets)
        files.write.mode("append").parquet(_files_log(root))
    return count


def undo_run(landed: DataFrame, runs: DataFrame, root: str, run_id: int) -> DataFrame:
    """Takes a run back out of the stored silver; returns the breweries whose record came from it.

    Each gets the record that silver would have without the run (``change`` is restored), or goes if no
    other run has a complete one (removed, with NULL in the record's columns). Other breweries keep their rows. Files
    of the run that land later are not merged either. Undoing a run again changes nothing.
    """
    spark = landed.sparkSession
    shared_root(spark)
    stored = versions.read_entries(spark, root, _SILVER, "bucket")
    lost = stored.where(F.col("run_id") == run_id).select("id", "bucket").checkpoint()
    others = landed.where(F.col("run_id") != run_id).join(lost, "id", "left_semi").join(runs.select(*RUN_ORDER), "run_id")
    restored = latest_valid_rows(others).join(lost, "id").checkpoint()
    touched = lost.select("bucket").distinct().checkpoint()
    if not touched.isEmpty():
        kept = stored.join(F.broadcast(touched), "bucket", "left_semi").where(F.col("run_id") != run_id)
        _replace_buckets(kept.unionByName(restored.select(*kept.columns)), touched, root)
    spark.createDataFrame([(run_id,)], "run_id long").coalesce(1).write.mode("append").parquet(_undone_log(root))
    found = trim_columns(restored, BREWERIES.trimmed).select(*RECORD_COLUMNS, "run_id", F.lit("restored").alias("change"))
    changes = lost.select("id").join(found, "id", "left").withColumn("change", F.coalesce("change", F.lit("removed")))
    return changes.select("id", "change", "run_id", *[c for c in RECORD_COLUMNS if c != "id"])


def read_silver(spark: SparkSession, root: str) -> DataFrame:
    """The stored silver: the record, its country trimmed, and the run it comes from."""
    return trim_columns(versions.read_entries(spark, root, _SILVER, "bucket"), BREWERIES.trimmed).select(*RECORD_COLUMNS, "run_id")


def update_history(landed: DataFrame, runs: DataFrame, root: str, buckets: int = BUCKETS) -> int:
    """Merges the archive's new files into the stored version history; returns how many there were.

    Runs later than all that an id has extend its last stretch or close it. An id that a new file
    has for an earlier run (or for one of the same time as its last) gets its history from the whole archive anew.
    New runs are joined to stretches before anything is stored, so an unchanged record is stored once.
    """
    spark = landed.sparkSession
    files = _new_files(landed, runs, root)
    count = files.count()
    if not count:
        return 0
    bucket = _bucket(spark, root, buckets)
    stretches = join_stretches(single_runs(run_versions(_rows_of(landed, files, root), runs)))
    new = stretches.drop("valid_to").withColumn("bucket", bucket).checkpoint()
    touched = new.select("bucket").distinct().checkpoint()
    if not touched.isEmpty():
        stored = versions.read_entries(spark, root, _HISTORY, "bucket").join(F.broadcast(touched), "bucket", "left_semi")
        last = stored.where("valid_to IS NULL").select("id", F.col("last_at").alias("last"))
        first = new.groupBy("id").agg(F.min("valid_from").alias("first"))
        late = first.join(last, "id").where("first <= last").select("id").checkpoint()
        pieces = stored.drop("valid_to", "bucket").unionByName(new.drop("bucket")).join(late, "id", "left_anti")
        if not late.isEmpty():
            pieces = pieces.unionByName(single_runs(run_versions(landed.join(late, "id", "left_semi"), runs)))
        _replace_buckets(join_stretches(pieces).withColumn("bucket", bucket), touched, root)
    files.write.mode("append").parquet(_files_log(root))
    return count


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored history: the record, valid_from, valid_to and runs of every stretch."""
    return versions.read_entries(spark, root, _HISTORY, "bucket").drop("last_at", "last_run", "bucket")
