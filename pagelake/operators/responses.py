"""The HTTP response log: which pages a run accepted, where it ended, what failed.

Rules shared by every report here:

* per ``(run_id, page)`` only the response with the highest ``attempt``
  counts; replayed log lines are exact copies and collapse;
* a run's cut-off is its smallest page >= 1 that is missing, an end marker or
  an error; the pages below it are the run's accepted pages;
* a short page before the cut-off does not end the run, and data pages after
  it are ignored.

Bodies are classified where they are read, so the shuffles that follow move
small rows; only jobs that land pages carry the body along.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pagelake.functions.pages import DATA, END, ERROR, array_length, error_kind, is_success, page_kind, parse_records
from pagelake.sources.lake import shared_root
from pagelake.spec import RECORD_COLUMNS, RECORD_SCHEMA

MISSING = "missing"


def classify(responses: DataFrame) -> DataFrame:
    """Adds ``kind`` (data, end, error) and ``records`` (elements of a data page).

    Parsing takes most of the time, so the length is a column of its own, computed once per body.
    """
    counted = responses.withColumn("_length", F.when(is_success("http_status"), array_length("body")))
    length = F.col("_length")
    return counted.withColumns(
        {"kind": page_kind("http_status", "body", length), "records": F.when(length > 0, length).cast("int")}
    ).drop("_length")


def latest_attempts(responses: DataFrame, keep_body: bool = False) -> DataFrame:
    """One row per ``(run_id, page)``: the response with the highest attempt.

    Columns: run_id, page, attempt, response_id, http_status, kind, records
    (and body when ``keep_body``). The choice is a ``max`` aggregate, so lower
    attempts and replays are dropped map-side, before the shuffle.
    """
    fields = ["attempt", "response_id", "http_status", "kind", "records"] + (["body"] if keep_body else [])
    classified = classify(responses)
    best = classified.groupBy("run_id", "page").agg(F.max(F.struct(*fields)).alias("_r"))
    return best.select("run_id", "page", *[F.col(f"_r.{f}").alias(f) for f in fields])


def page_table(responses: DataFrame) -> DataFrame:
    """``latest_attempts`` without bodies, computed once and checkpointed.

    Every cut-off report reads this small table (one row per run and page)
    several times; checkpointing it to the shared checkpoint folder means the
    response log, and its bodies, are read and classified only once.
    """
    shared_root(responses.sparkSession)
    return latest_attempts(responses).checkpoint()


def with_bodies(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """``pages`` (with response_id) plus the body of each page's response.

    One more read of the log, of the response_id and body columns only;
    replayed copies of a response collapse.
    """
    bodies = responses.select("response_id", "body")
    return pages.join(bodies, "response_id").dropDuplicates(["response_id"])


def cutoffs(latest: DataFrame) -> DataFrame:
    """Per run: ``cutoff_page`` and ``end_reason`` (end, error or missing).

    The cut-off is the smallest page >= 1 that is not a data page. Candidates
    are page 1 and every data page + 1; the cut-off is the smallest candidate
    that is not itself a data page. This is two joins on (run_id, page) and a
    ``min`` per run, so a run with a huge number of pages is still spread
    over many tasks.
    """
    data = latest.where((F.col("kind") == F.lit(DATA)) & (F.col("page") >= 1)).select("run_id", "page")
    runs = latest.select("run_id").distinct()
    candidates = data.select("run_id", (F.col("page") + 1).alias("page")).unionByName(
        runs.withColumn("page", F.lit(1))
    )
    gaps = candidates.join(data, ["run_id", "page"], "left_anti")
    cut = gaps.groupBy("run_id").agg(F.min("page").alias("cutoff_page"))
    at_cut = latest.select("run_id", F.col("page").alias("cutoff_page"), "kind")
    return cut.join(at_cut, ["run_id", "cutoff_page"], "left").select(
        "run_id", "cutoff_page", F.coalesce("kind", F.lit(MISSING)).alias("end_reason")
    )


def accepted(latest: DataFrame, cut: DataFrame | None = None) -> DataFrame:
    """The data pages of each run below its cut-off (all columns of ``latest``)."""
    cut = cutoffs(latest) if cut is None else cut
    data = latest.where((F.col("kind") == F.lit(DATA)) & (F.col("page") >= 1))
    return data.join(cut.select("run_id", "cutoff_page"), "run_id").where(
        F.col("page") < F.col("cutoff_page")
    ).drop("cutoff_page")


def accepted_pages(responses: DataFrame, keep_body: bool = False) -> DataFrame:
    """Accepted pages straight from the response log (with their bodies when ``keep_body``)."""
    pages = accepted(page_table(responses))
    return with_bodies(pages, responses) if keep_body else pages


def cutoff_report(responses: DataFrame) -> DataFrame:
    """Per run: cut-off page, why the run ended, accepted pages and their records."""
    latest = page_table(responses)
    cut = cutoffs(latest)
    records = accepted(latest, cut).groupBy("run_id").agg(F.sum("records").alias("records"))
    return cut.join(records, "run_id", "left").select(
        "run_id",
        F.col("cutoff_page").cast("int").alias("cutoff_page"),
        "end_reason",
        (F.col("cutoff_page") - 1).cast("int").alias("accepted_pages"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
    )


def page_elements(pages: DataFrame, keep: tuple[str, ...] = ("run_id", "page")) -> DataFrame:
    """One row per array element of each page body: ``keep``, ``element`` (from 1), the 16 fields."""
    exploded = pages.select(*keep, F.posexplode(parse_records("body")).alias("_pos", "_rec"))
    return exploded.select(
        *keep, (F.col("_pos") + 1).cast("int").alias("element"), *[F.col(f"_rec.{c}").alias(c) for c in RECORD_COLUMNS]
    )


def page_records(pages: DataFrame, keep: tuple[str, ...] = ("run_id", "page")) -> DataFrame:
    """The records of each page body, typed to the record schema (no element number)."""
    return pages.select(*keep, F.inline(parse_records("body"))).select(*keep, *RECORD_COLUMNS)


def distinct_responses(responses: DataFrame, columns: list[str]) -> DataFrame:
    """One row per response_id with ``columns`` (copies of a response_id are identical)."""
    return responses.select("response_id", *[c for c in columns if c != "response_id"]).dropDuplicates(["response_id"])


def failed_responses(responses: DataFrame) -> DataFrame:
    """Every error response once, with its kind and whether a later attempt of its page succeeded."""
    light = responses.select(
        "response_id", "run_id", "page", "attempt", "http_status",
        page_kind("http_status", "body").alias("kind"),
        error_kind("http_status", "body").alias("error_kind"),
    ).dropDuplicates(["response_id"])
    ok = light.where(F.col("kind").isin(DATA, END)).groupBy("run_id", "page").agg(
        F.max("attempt").alias("_ok_attempt")
    )
    errors = light.where(F.col("error_kind").isNotNull())
    return errors.join(ok, ["run_id", "page"], "left").select(
        "response_id", "run_id", "page", "attempt", "http_status",
        F.col("error_kind").alias("kind"),
        F.coalesce(F.col("_ok_attempt") > F.col("attempt"), F.lit(False)).alias("recovered"),
    )


def replayed_lines(responses: DataFrame) -> DataFrame:
    """response_ids logged more than once, with their copy count."""
    return (
        responses.groupBy("response_id")
        .agg(F.min("run_id").alias("run_id"), F.min("page").alias("page"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def latency_ms(requested: str = "requested_at", received: str = "received_at") -> Column:
    """Milliseconds between request and response, microseconds kept as fractions."""
    return ((F.unix_micros(F.col(received)) - F.unix_micros(F.col(requested))) / F.lit(1000.0)).cast("double")


def nearest_rank(value: str, p: float) -> Column:
    """The value at position ceil(p * n) of the ascending values (an exact aggregate)."""
    return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY {value})").cast("double")


def latency_by_run(responses: DataFrame) -> DataFrame:
    """Per run: answered responses, nearest-rank p50 and p95, max latency, timeouts."""
    distinct = distinct_responses(responses, ["run_id", "requested_at", "received_at"])
    timed = distinct.withColumn("ms", latency_ms())
    answered = timed.where(F.col("received_at").isNotNull()).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("responses"),
        nearest_rank("ms", 0.5).alias("p50_ms"),
        nearest_rank("ms", 0.95).alias("p95_ms"),
        F.max("ms").alias("max_ms"),
    )
    timeouts = timed.where(F.col("received_at").isNull()).groupBy("run_id").agg(F.count(F.lit(1)).alias("timeouts"))
    return answered.join(timeouts, "run_id", "left").select(
        "run_id", "responses", "p50_ms", "p95_ms", "max_ms", F.coalesce("timeouts", F.lit(0)).cast("bigint").alias("timeouts")
    )


def run_summary(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Per logged run: requests, pages, retried pages, how the log ends, and whether the scheduler agrees."""
    # Copies of a response_id are identical lines, so each response_id sits in
    # exactly one (run, page, attempt): one aggregation gives requests, pages
    # and retries from a single read of four light columns.
    per_attempt = responses.groupBy("run_id", "page", "attempt").agg(F.count_distinct("response_id").alias("_ids"))
    per_page = per_attempt.groupBy("run_id", "page").agg(
        F.count(F.lit(1)).alias("_attempts"), F.sum("_ids").alias("_ids")
    )
    counts = per_page.groupBy("run_id").agg(
        F.sum("_ids").cast("bigint").alias("requests"),
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(F.col("_attempts") > 1, 1)).alias("retried_pages"),
    )
    report = cutoff_report(responses)
    state = runs.select("run_id", "state")
    joined = counts.join(report, "run_id").join(state, "run_id", "left")
    mismatch = (
        ((F.col("state") == F.lit("success")) & (F.col("end_reason") != F.lit(END)))
        | ((F.col("state") == F.lit("failed")) & (F.col("end_reason") == F.lit(END)))
    )
    return joined.select(
        "run_id", "requests", "pages", "retried_pages", "accepted_pages", "records", "end_reason", "state",
        F.coalesce(mismatch, F.lit(False)).alias("mismatch"),
    )


def short_pages(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Accepted pages with fewer records than requested that are not the run's last accepted page."""
    latest = page_table(responses)
    cut = cutoffs(latest)
    pages = accepted(latest, cut).join(cut.select("run_id", "cutoff_page"), "run_id")
    per_page = runs.select("run_id", "per_page")
    return (
        pages.join(per_page, "run_id")
        .where((F.col("page") < F.col("cutoff_page") - 1) & (F.col("records") < F.col("per_page")))
        .select("run_id", "page", "records", "per_page")
    )


ID_ONLY = StructType([StructField("id", StringType(), True)])


def shifted_records(responses: DataFrame) -> DataFrame:
    """Ids found on more than one accepted page of the same run."""
    pages = accepted_pages(responses, keep_body=True)
    ids = pages.select("run_id", "page", F.inline(parse_records("body", ID_ONLY))).where(F.col("id").isNotNull())
    grouped = ids.groupBy("run_id", "id").agg(
        F.array_sort(F.collect_set("page")).alias("pages"), F.count(F.lit(1)).alias("occurrences")
    )
    return grouped.where(F.size("pages") >= 2)


def _element_objects(pages: DataFrame) -> DataFrame:
    """Each object element of each page as ``map<string, variant>`` (key order kept)."""
    elements = F.try_variant_get(F.try_parse_json("body"), "$", "array<variant>")
    exploded = pages.select("response_id", F.explode(elements).alias("_e"))
    return exploded.select(
        "response_id", F.try_variant_get("_e", "$", "map<string,variant>").alias("obj")
    ).where(F.col("obj").isNotNull())


def _accepted_distinct_bodies(responses: DataFrame) -> DataFrame:
    return accepted_pages(responses, keep_body=True).select("response_id", "body")


def key_presence(responses: DataFrame) -> DataFrame:
    """Per key name found in accepted elements, and per record field: how many elements hold it."""
    objects = _element_objects(_accepted_distinct_bodies(responses))
    spark = responses.sparkSession
    elements = objects.select(F.count(F.lit(1))).scalar()
    counts = objects.select(F.explode(F.map_keys("obj")).alias("key_name")).groupBy("key_name").agg(
        F.count(F.lit(1)).alias("found")
    )
    known = spark.createDataFrame([(c,) for c in RECORD_COLUMNS], "key_name string")
    merged = counts.join(known.withColumn("known", F.lit(True)), "key_name", "full")
    return merged.select(
        "key_name",
        F.coalesce("known", F.lit(False)).alias("known"),
        F.coalesce("found", F.lit(0)).cast("bigint").alias("present"),
        F.coalesce(elements, F.lit(0)).cast("bigint").alias("elements"),
    )


def _json_type(value: Column) -> Column:
    schema = F.schema_of_variant(value)
    return (
        F.when(schema == F.lit("STRING"), F.lit("string"))
        .when(schema == F.lit("BOOLEAN"), F.lit("boolean"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema == F.lit("VOID"), F.lit(None))
        .otherwise(F.lit("number"))
    )


def type_mismatches(responses: DataFrame) -> DataFrame:
    """Record fields whose JSON type differs from the record schema, with the smallest example."""
    objects = _element_objects(_accepted_distinct_bodies(responses))
    fields = objects.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("obj")[c].alias("v")) for c in RECORD_COLUMNS])
        ).alias("f")
    ).select("f.column_name", "f.v")
    typed = fields.where(F.col("v").isNotNull()).select(
        "column_name", _json_type(F.col("v")).alias("found_type"), F.to_json("v").alias("text")
    )
    expected = F.when(F.col("column_name").isin(*[f.name for f in RECORD_SCHEMA.fields if f.dataType.typeName() == "double"]), F.lit("number")).otherwise(F.lit("string"))
    return (
        typed.where(F.col("found_type").isNotNull() & (F.col("found_type") != expected))
        .groupBy("column_name", "found_type")
        .agg(F.count(F.lit(1)).alias("values"), F.min("text").alias("example"))
    )


_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def coerce_number(typed: Column, text: Column) -> Column:
    """A JSON number as is; a JSON string holding a plain decimal number as that number; else NULL."""
    return F.coalesce(typed, F.when(text.rlike(_DECIMAL_TEXT), text.cast("double")))


_COORDS_AS_TEXT = StructType(
    [StructField("id", StringType(), True), StructField("longitude", StringType(), True), StructField("latitude", StringType(), True)]
)


def coerced_coordinates(responses: DataFrame) -> DataFrame:
    """Coordinates of every accepted element, quoted numbers read as numbers."""
    pages = accepted_pages(responses, keep_body=True)
    both = pages.select(
        "run_id", "page",
        F.arrays_zip(parse_records("body"), parse_records("body", _COORDS_AS_TEXT)).alias("z"),
    )
    exploded = both.select("run_id", "page", F.posexplode("z").alias("_pos", "_p"))
    typed, text = F.col("_p.0"), F.col("_p.1")
    return exploded.select(
        "run_id", "page", (F.col("_pos") + 1).cast("int").alias("element"),
        text["id"].alias("id"),
        coerce_number(typed["longitude"], text["longitude"]).alias("longitude"),
        coerce_number(typed["latitude"], text["latitude"]).alias("latitude"),
    )


def retry_outcomes(responses: DataFrame) -> DataFrame:
    """Per logged run: pages asked more than once, how many a retry turned into data or an end,
    and how many still failed on their last attempt."""
    classified = classify(responses)
    per_page = classified.groupBy("run_id", "page").agg(
        F.min(F.struct("attempt", "response_id", "kind")).alias("first"),
        F.max(F.struct("attempt", "response_id", "kind")).alias("last"),
    )
    retried = F.col("last.attempt") > F.col("first.attempt")
    return per_page.groupBy("run_id").agg(
        F.count(F.when(retried, 1)).alias("retried_pages"),
        F.count(
            F.when(retried & (F.col("first.kind") == F.lit(ERROR)) & F.col("last.kind").isin(DATA, END), 1)
        ).alias("recovered_pages"),
        F.count(F.when(retried & (F.col("last.kind") == F.lit(ERROR)), 1)).alias("failed_after_retry"),
    )


def page_size_profile(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: accepted pages that hold exactly the requested number of records, fewer
    (not counting the run's last accepted page) or more."""
    latest = page_table(responses)
    cut = cutoffs(latest)
    pages = accepted(latest, cut).join(cut.select("run_id", "cutoff_page"), "run_id").join(
        runs.select("run_id", "per_page"), "run_id"
    )
    last = F.col("page") == F.col("cutoff_page") - 1
    return pages.groupBy("run_id", "per_page").agg(
        F.count(F.lit(1)).alias("accepted_pages"),
        F.count(F.when(F.col("records") == F.col("per_page"), 1)).alias("full_pages"),
        F.count(F.when((F.col("records") < F.col("per_page")) & ~last, 1)).alias("short_pages"),
        F.count(F.when(F.col("records") > F.col("per_page"), 1)).alias("long_pages"),
    )
