"""Lake storage: raw page files (bronze) and typed, partitioned tables (silver, gold).

Writers replace what they target (static overwrite set on the writer, so a
session default cannot turn it into a merge): partitions absent from the new
content disappear, and empty content leaves an empty table.
"""

from __future__ import annotations

import hashlib
import os
import urllib.parse
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from pagelake.functions.pages import number_from_text, parse_records, text_schema
from pagelake.spec import RECORD_SCHEMA

# Options that make each format give back exactly what was written: NULL stays
# apart from the empty string, spaces and tabs at the ends of values survive,
# and quotes or line breaks inside text round-trip. The CSV writer leaves NULL
# unquoted and empty and quotes an empty string; the reader gets a NULL marker
# of its own, so that only an unquoted empty field becomes NULL again.
_CSV_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_WRITE = {**_CSV_COMMON, "nullValue": ""}
_CSV_READ = {**_CSV_COMMON, "nullValue": "\u0000", "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}
_JSON_WRITE = {"ignoreNullFields": "true"}
WRITE_OPTIONS: dict[str, dict[str, str]] = {"csv": _CSV_WRITE, "json": _JSON_WRITE}
READ_OPTIONS_BY_FORMAT: dict[str, dict[str, str]] = {"csv": _CSV_READ}
FORMATS: tuple[str, ...] = ("parquet", "orc", "json", "csv")


def land_pages(pages: DataFrame, path: str, partition_by: Sequence[str] = ("page",), dynamic: bool = False) -> None:
    """Writes each page body as its own text file under ``partition_by`` directories.

    The whole folder is replaced, so pages of an earlier, longer run do not
    linger; with ``dynamic`` only the given pages are. The text writer ends each file with one line break, which
    ``read_page_texts`` removes again.

    On a local or mounted disk Hadoop may start several processes for each file, to set its permissions. There, a new
    folder gets its files straight from the tasks.
    """
    whole_numbers = all(pages.schema[c].dataType.typeName() in ("integer", "long") for c in partition_by)
    if whole_numbers and _on_disk(pages.sparkSession, path) and not exists(pages.sparkSession, path):
        _land_new_folder(pages, path, partition_by)
        return
    (
        pages.select(*partition_by, "body")
        .repartition(*partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .partitionBy(*partition_by)
        .text(path)
    )


def _land_new_folder(pages: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Writes the page files next to ``path`` and renames their folder once all are there, so readers see all pages or none."""
    spark = pages.sparkSession
    unfinished = f"{path.rstrip('/')}.{uuid.uuid4().hex}"
    _file_system(spark, path).mkdirs(_hadoop_path(spark, unfinished))
    root = urllib.parse.unquote(urllib.parse.urlparse(unfinished).path) if unfinished.startswith("file:") else unfinished

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder, body in zip(batch["folder"].to_pylist(), batch["body"].to_pylist()):
                text = f"{body or ''}\n".encode()
                name = os.path.join(root, folder, hashlib.sha256(text).hexdigest()[:32])
                os.makedirs(os.path.dirname(name), exist_ok=True)
                # a repeated task writes the same names again, and each file appears whole
                part = os.path.join(root, folder, f".{uuid.uuid4().hex}")
                with open(part, "wb") as file:
                    file.write(text)
                os.replace(part, f"{name}.txt")
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int64())], ["files"])

    unknown = F.lit("__HIVE_DEFAULT_PARTITION__")
    folder = F.concat_ws("/", *[F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), unknown)) for c in partition_by])
    pages.select(folder.alias("folder"), "body").mapInArrow(store, "files long").agg(F.sum("files")).collect()
    if not _file_system(spark, path).rename(_hadoop_path(spark, unfinished), _hadoop_path(spark, path)):
        raise OSError(f"could not rename {unfinished} to {path}")


def read_page_texts(spark: SparkSession, path: str, folders: str | None = None) -> DataFrame:
    """Landed page files as (body, partition columns...), one row per file, text as sent.

    ``folders`` gives the partition columns' types; without it they are inferred, which needs at least one file.
    """
    reader = spark.read.schema(f"value string, {folders}") if folders else spark.read
    files = reader.text(path, wholetext=True)
    body = F.when(F.col("value").endswith("\n"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(
        F.col("value")
    )
    # a blank file marks a page that its run no longer has
    return files.withColumn("body", body).drop("value").where("body != ''")


def scan_pages(
    spark: SparkSession,
    path: str,
    schema: StructType = RECORD_SCHEMA,
    mode: str = "PERMISSIVE",
    coerce: bool = False,
) -> DataFrame:
    """Reads page files as multi-line JSON documents, one row per array element.

    The schema is given, never inferred, and each element is read on its own. With the default PERMISSIVE mode a
    value that does not fit its field becomes NULL and a file that does not
    parse gives one all-NULL row; ``mode="FAILFAST"`` raises instead. With
    ``coerce`` numeric fields are read as text and a number sent as a quoted
    string (``"16.37"``) is kept as that number instead of becoming NULL.
    Partition columns of the folder layout (page, run_id) come after the record.
    """
    read_as = text_schema(schema) if coerce else schema
    files = read_page_texts(spark, path)
    # a file that does not parse still gives a row
    records = F.coalesce(parse_records("body", read_as, mode), F.array(F.lit(None).cast(read_as)))
    folders = [c for c in files.columns if c != "body"]
    raw = files.select(*folders, F.inline(records)).select(*read_as.names, *folders)
    if not coerce:
        return raw
    numeric = [f.name for f in schema.fields if f.dataType.typeName() == "double"]
    return raw.withColumns({c: number_from_text(c) for c in numeric})


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    dynamic: bool = False,
) -> None:
    """Replaces the table at ``path``; with ``dynamic`` only the partitions present in ``df``."""
    writer = (
        df.write.format(fmt)
        .mode("overwrite")
        .options(**WRITE_OPTIONS.get(fmt, {}))
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Reads a table with a fixed schema; partition columns come from directory names.

    Columns come back in schema order (or as ``columns``), so a partition
    column sits where the schema puts it, not last.
    """
    df = spark.read.format(fmt).schema(schema).options(**READ_OPTIONS_BY_FORMAT.get(fmt, {})).load(path)
    return df.select(*(columns or [f.name for f in schema.fields]))


def _hadoop_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _file_system(spark: SparkSession, path: str):
    return _hadoop_path(spark, path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _on_disk(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an absolute path on a local or mounted disk."""
    return _file_system(spark, path).getUri().getScheme() == "file" and path.startswith(("/", "file:/"))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    return _file_system(spark, path).exists(_hadoop_path(spark, path))


def read_if_exists(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame | None:
    if not exists(spark, path):
        return None
    try:
        return read_table(spark, path, schema, fmt)
    except AnalysisException:
        return None
