"""Reports across harvest runs: ordering, churn, history, change feeds, upserts.

Runs are ordered by the scheduler's ``scheduled_at``, then ``run_id``. Only
runs present both in the landed archive and in the scheduler record count.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagelake.functions.ordering import smallest_per_key
from pagelake.operators.clean import curate, trim_columns
from pagelake.sources.lake import shared_root
from pagelake.spec import BREWERIES, RECORD_COLUMNS

RUN_ORDER = ("scheduled_at", "run_id")
_VALUE_COLUMNS = RECORD_COLUMNS[1:]


def number_in_order(df: DataFrame, order: Sequence[str], name: str = "seq") -> DataFrame:
    """Adds ``name``: the 1-based position of each row in the global order by ``order``.

    ``order`` must be unique per row. Rows are range-partitioned on ``order``,
    numbered inside each range, and shifted by the sizes of the ranges before
    them; only one row per range (a few hundred at most) meets in one task,
    never the whole table. The numbered table is checkpointed, so the ranges
    are computed once even if a task is retried.
    """
    shared_root(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    ).checkpoint()
    sizes = local.groupBy("_range").agg(F.max("_local").alias("_size"))
    offsets = sizes.select(
        "_range",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    numbered = local.join(F.broadcast(offsets), "_range")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_range", "_local", "_offset"
    )


def with_previous(df: DataFrame, order: Sequence[str], key: str, prev: str) -> DataFrame:
    """Adds ``prev``: the ``key`` of the row just before each row in the order by ``order``."""
    numbered = number_in_order(df, order, "_seq")
    before = numbered.select((F.col("_seq") + 1).alias("_seq"), F.col(key).alias(prev))
    return numbered.join(before, "_seq", "left").drop("_seq")


def runs_in_both(landed: DataFrame, runs: DataFrame) -> DataFrame:
    """Scheduler rows of the runs that landed at least one row."""
    landed_runs = landed.select("run_id").distinct()
    return runs.join(landed_runs, "run_id", "left_semi")


def ordered_runs(landed: DataFrame, runs: DataFrame) -> DataFrame:
    """run_id, scheduled_at and prev_run_id of every run in both tables."""
    both = runs_in_both(landed, runs).select("run_id", "scheduled_at")
    return with_previous(both, RUN_ORDER, "run_id", "prev_run_id")


def latest_run_id(runs: DataFrame) -> Column:
    """The last run in run order, as a scalar subquery."""
    return runs.select(F.max(F.struct(*RUN_ORDER)).getField("run_id")).scalar()


def churn(landed: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run after the first: ids landed, ids added and ids removed since the previous run.

    The overlap of consecutive runs is an equi-join of (run, id) pairs on
    (previous run, id), so no id set is ever gathered in one place.
    """
    order = ordered_runs(landed, runs).select("run_id", "prev_run_id")
    pairs = landed.where(F.col("id").isNotNull()).select("run_id", "id").distinct()
    sizes = pairs.groupBy("run_id").agg(F.count(F.lit(1)).alias("ids"))
    linked = pairs.join(order, "run_id").where(F.col("prev_run_id").isNotNull())
    earlier = pairs.select(F.col("run_id").alias("prev_run_id"), "id")
    common = linked.join(earlier, ["prev_run_id", "id"], "left_semi").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("common")
    )
    prev_sizes = sizes.select(F.col("run_id").alias("prev_run_id"), F.col("ids").alias("prev_ids"))
    out = (
        order.where(F.col("prev_run_id").isNotNull())
        .join(sizes, "run_id", "left")
        .join(prev_sizes, "prev_run_id", "left")
        .join(common, "run_id", "left")
    )
    ids, prev_ids, same = (F.coalesce(F.col(c), F.lit(0)) for c in ("ids", "prev_ids", "common"))
    return out.select(
        "run_id", F.col("prev_run_id").alias("previous_run_id"), ids.cast("bigint").alias("ids"),
        (ids - same).cast("bigint").alias("added"), (prev_ids - same).cast("bigint").alias("removed"),
    )


def type_transitions(landed: DataFrame, runs: DataFrame) -> DataFrame:
    """How often ids change type from one of their runs to the next, per (from, to) pair."""
    per_run = (
        landed.where(F.col("id").isNotNull() & F.col("brewery_type").isNotNull())
        .groupBy("id", "run_id")
        .agg(F.min("brewery_type").alias("to_type"))
        .join(runs.select(*RUN_ORDER), "run_id")
    )
    walk = Window.partitionBy("id").orderBy(*RUN_ORDER)
    steps = per_run.withColumn("from_type", F.lag("to_type").over(walk)).where(
        F.col("from_type").isNotNull() & (F.col("from_type") != F.col("to_type"))
    )
    per_id = steps.groupBy("from_type", "to_type", "id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy("from_type", "to_type").agg(
        F.sum("n").cast("bigint").alias("transitions"), F.count(F.lit(1)).alias("breweries")
    )


def first_last_seen(landed: DataFrame, runs: DataFrame) -> DataFrame:
    """Per id: earliest and latest scheduled time of the runs landing it, their number, its rows."""
    per_run = landed.where(F.col("id").isNotNull()).groupBy("id", "run_id").agg(F.count(F.lit(1)).alias("n"))
    timed = per_run.join(runs.select("run_id", "scheduled_at"), "run_id", "left")
    return timed.groupBy("id").agg(
        F.min("scheduled_at").alias("first_seen"),
        F.max("scheduled_at").alias("last_seen"),
        F.count("scheduled_at").alias("runs"),
        F.sum("n").cast("bigint").alias("rows"),
    )


def stale_files(landed: DataFrame, runs: DataFrame) -> DataFrame:
    """Page files whose last writer, replaying runs in order into one folder, is not the last run."""
    both = runs_in_both(landed, runs)
    files = landed.groupBy("source_file", "run_id").agg(
        F.min("page").alias("page"), F.count(F.lit(1)).alias("rows")
    ).join(both.select(*RUN_ORDER), "run_id")
    writer = files.groupBy("source_file").agg(F.max(F.struct(*RUN_ORDER, "page", "rows")).alias("_w"))
    return writer.select(
        "source_file", F.col("_w.page").alias("page"), F.col("_w.run_id").alias("writer_run_id"),
        F.col("_w.rows").cast("bigint").alias("rows"),
    ).where(F.col("writer_run_id") != latest_run_id(both))


def late_files(landed: DataFrame, runs: DataFrame, late_after: str = "1 hour") -> DataFrame:
    """Files landed more than ``late_after`` after their run started, with how many files of
    runs started later had already landed before them.

    A file is written after its run starts, so the files that count for a late
    file (run start S, landing L) belong to runs started between S and L. The
    count is a band join: each late file visits the hourly buckets of run starts
    between S and L (a number bounded by the lateness, not by the data), and
    meets only the files of runs started in those hours.
    """
    started = runs.where(F.col("started_at").isNotNull()).select("run_id", "started_at")
    files = landed.select("run_id", "source_file", "landed_at").distinct().join(started, "run_id")
    late = files.where(F.col("landed_at") > F.col("started_at") + F.expr(f"INTERVAL {late_after}")).withColumn(
        "delay_minutes", ((F.unix_micros("landed_at") - F.unix_micros("started_at")) / F.lit(60_000_000.0)).cast("double")
    )
    hour = F.expr("INTERVAL 1 HOUR")
    buckets = late.withColumn(
        "_bucket", F.explode(F.sequence(F.date_trunc("hour", "started_at"), F.date_trunc("hour", "landed_at"), hour))
    )
    points = files.select(
        F.col("run_id").alias("_run"), F.col("started_at").alias("_start"), F.col("landed_at").alias("_landed"),
        F.date_trunc("hour", "started_at").alias("_bucket"),
    )
    matches = buckets.join(points, "_bucket").where(
        (F.col("_start") > F.col("started_at")) & (F.col("_landed") < F.col("landed_at"))
    )
    counts = matches.groupBy("run_id", "source_file", "landed_at").agg(F.count(F.lit(1)).alias("later_files"))
    return late.join(counts, ["run_id", "source_file", "landed_at"], "left").select(
        "run_id", "source_file", "landed_at", "delay_minutes",
        F.coalesce("later_files", F.lit(0)).cast("bigint").alias("later_files"),
    )


def interrupted(runs: DataFrame, responses: DataFrame, landed: DataFrame) -> DataFrame:
    """Runs that did not finish cleanly, with what reached the response log and the archive."""
    bad = runs.where(
        F.col("finished_at").isNull() | F.col("state").isNull() | (F.col("state") != F.lit("success"))
    )
    logged = responses.select("run_id", "page").distinct().groupBy("run_id").agg(F.count(F.lit(1)).alias("logged_pages"))
    stored = landed.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("landed_rows"), F.count_distinct("source_file").alias("landed_files")
    )
    out = bad.join(logged, "run_id", "left").join(stored, "run_id", "left")
    return out.select(
        "run_id", "state", "scheduled_at", "started_at",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("logged_pages", "landed_rows", "landed_files")],
    )


def _record_struct() -> Column:
    return F.struct(*[F.col(c) for c in RECORD_COLUMNS])


def run_versions(landed: DataFrame, runs: DataFrame) -> DataFrame:
    """Per (id, run): the record as landed (smallest copy if the run holds several) and the run's time.

    A record moves once for up to 63 runs in a row that landed it, with one bit for each of them. The runs
    are told apart again where all rows of the id are, so what follows per id moves nothing.
    """
    spark = landed.sparkSession
    numbered = F.broadcast(number_in_order(runs.select(*RUN_ORDER), RUN_ORDER, "_seq"))
    rows = landed.where(F.col("id").isNotNull()).join(numbered, "run_id")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("_seq") % 63).cast("int"))
    packed = rows.groupBy(*RECORD_COLUMNS, F.floor(F.col("_seq") / 63).alias("_block")).agg(F.bit_or(bit).alias("_bits"))
    # a fixed number of tasks: the packed rows are few, the unpacked ones are not
    dealt = packed.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "id")
    held = F.filter(F.sequence(F.lit(0), F.lit(62)), lambda i: F.getbit("_bits", i) == 1)
    unpacked = dealt.select(*RECORD_COLUMNS, "_block", F.explode(held).alias("_bit")).select(
        *RECORD_COLUMNS, (F.col("_block") * 63 + F.col("_bit")).alias("_seq")
    )
    return smallest_per_key(unpacked.join(numbered, "_seq"), ["id", *RUN_ORDER], _VALUE_COLUMNS)


def single_runs(versions: DataFrame) -> DataFrame:
    """Every version (id, scheduled_at, run_id, record) as a stretch of one run."""
    return versions.select(
        "id", *_VALUE_COLUMNS, F.col("scheduled_at").alias("valid_from"), F.lit(1).cast("bigint").alias("runs"),
        F.col("scheduled_at").alias("last_at"), F.col("run_id").alias("last_run"),
    )


def join_stretches(stretches: DataFrame) -> DataFrame:
    """Joins neighbouring stretches of an id that hold the same record, and ends each where the next begins.

    The stretches of an id may not overlap. Joining some first and the rest later gives the same result.
    """
    walk = Window.partitionBy("id").orderBy("last_at", "last_run")
    marked = stretches.withColumn("_rec", F.struct(*_VALUE_COLUMNS)).withColumn(
        "_new", F.coalesce(~F.col("_rec").eqNullSafe(F.lag("_rec").over(walk)), F.lit(True)).cast("int")
    )
    numbered = marked.withColumn("_stretch", F.sum("_new").over(walk.rowsBetween(Window.unboundedPreceding, 0)))
    joined = numbered.groupBy("id", "_stretch").agg(
        F.min("_rec").alias("_rec"), F.min("valid_from").alias("valid_from"), F.sum("runs").alias("runs"),
        F.max(F.struct("last_at", "last_run")).alias("_last"),
    )
    return joined.select(
        "id", *[F.col(f"_rec.{c}").alias(c) for c in _VALUE_COLUMNS],
        "valid_from",
        F.lead("valid_from").over(Window.partitionBy("id").orderBy("_stretch")).alias("valid_to"),
        "runs", "_last.last_at", "_last.last_run",
    )


def version_history(versions: DataFrame) -> DataFrame:
    """Stretches of consecutive runs with an unchanged record, per id (type 2 history).

    ``versions`` holds id, scheduled_at, run_id and the record columns.
    """
    return join_stretches(single_runs(versions)).drop("last_at", "last_run")


def _snapshot_diff(cur: DataFrame, prev: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Full outer join of two keyed snapshots (NULL keys match NULL keys); values prefixed c_ and p_."""
    c = cur.select(*keys, *[F.col(v).alias(f"c_{v}") for v in values], F.lit(True).alias("_in_cur"))
    p = prev.select(*[F.col(k).alias(f"_p_{k}") for k in keys], *[F.col(v).alias(f"p_{v}") for v in values], F.lit(True).alias("_in_prev"))
    cond = [c[k].eqNullSafe(p[f"_p_{k}"]) for k in keys]
    joined = c.join(p, cond, "full")
    return joined.select(
        *[F.when(F.col("_in_cur"), F.col(k)).otherwise(F.col(f"_p_{k}")).alias(k) for k in keys],
        *[F.col(f"c_{v}") for v in values], *[F.col(f"p_{v}") for v in values],
        F.coalesce("_in_cur", F.lit(False)).alias("_in_cur"), F.coalesce("_in_prev", F.lit(False)).alias("_in_prev"),
    )


def change_feed(landed: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run after the first: ids its silver inserts, updates or deletes against the previous run's silver.

    All rows of an id meet once. There each of its runs is compared with the id's run before it: an
    id missing from the runs between was deleted in the first of them and inserted again later.
    """
    order = ordered_runs(landed, runs).select("run_id", "scheduled_at", "prev_run_id")
    after = order.select(F.col("prev_run_id").alias("run_id"), F.col("run_id").alias("_next_run")).where("run_id IS NOT NULL")
    placed = F.broadcast(order.join(after, "run_id", "left"))
    by_id = landed.where(F.col("id").isNotNull()).repartition("id")
    silver = curate(by_id, by=["run_id"])
    walk = Window.partitionBy("id").orderBy(*RUN_ORDER)
    record = F.struct(*[F.col(c) for c in _VALUE_COLUMNS])
    seen = silver.join(placed, "run_id").select(
        "id", *RUN_ORDER, "prev_run_id", "_next_run", record.alias("rec")
    ).withColumns({
        "_before": F.lag("run_id").over(walk), "_rec_before": F.lag("rec").over(walk), "_after": F.lead("run_id").over(walk)
    })
    kept = F.col("_before").eqNullSafe(F.col("prev_run_id"))
    here = F.when(F.col("prev_run_id").isNotNull() & ~kept, F.lit("insert")).when(
        F.col("prev_run_id").isNotNull() & ~F.col("rec").eqNullSafe(F.col("_rec_before")), F.lit("update")
    )
    gone = F.when(F.col("_next_run").isNotNull() & ~F.col("_next_run").eqNullSafe(F.col("_after")), F.lit("delete"))
    changes = F.array(
        F.struct(F.col("run_id"), here.alias("change")), F.struct(F.col("_next_run").alias("run_id"), gone.alias("change"))
    )
    return seen.select("id", "rec", F.inline(changes)).where(F.col("change").isNotNull()).select(
        "run_id", "change", "id", *[F.col("rec")[c].alias(c) for c in _VALUE_COLUMNS]
    )


def latest_valid_rows(timed: DataFrame) -> DataFrame:
    """Per id, the complete row of the latest run (smallest page, then smallest record), as landed.

    ``timed`` holds the record, run_id, page and scheduled_at, and so does the result, which can be merged again.
    A record that many runs landed unchanged is first reduced to its latest run. That takes a hash table of
    distinct records, where choosing among whole records sorts every row.
    """
    valid = timed.where(F.col("id").isNotNull() & F.col("country").isNotNull() & F.col("brewery_type").isNotNull())
    # one number that orders like (scheduled_at, run_id)
    place = F.unix_micros("scheduled_at").cast("decimal(18,0)") * F.lit(Decimal(10**20)) + F.col("run_id")
    distinct = valid.groupBy(*RECORD_COLUMNS, "page").agg(
        F.max("scheduled_at").alias("scheduled_at"), F.max_by("run_id", place).alias("run_id")
    )
    keyed = distinct.withColumns({"_later": -F.unix_micros("scheduled_at"), "_higher": -F.col("run_id")})
    order = ["_later", "_higher", "page", *_VALUE_COLUMNS]
    return smallest_per_key(keyed, ["id"], order, ["run_id", "scheduled_at"]).drop("_later", "_higher")


def latest_valid_records(landed: DataFrame, runs: DataFrame) -> DataFrame:
    """Per id, the complete record from the latest run that landed one, with its country trimmed."""
    winners = latest_valid_rows(landed.join(runs.select(*RUN_ORDER), "run_id"))
    return trim_columns(winners, BREWERIES.trimmed).select(*RECORD_COLUMNS, "run_id")


def snapshot_changes(gold: DataFrame, order: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Differences of a per-run snapshot from the previous run's, missing values as 0.

    ``gold`` has run_id, ``keys`` and ``value``; ``order`` maps run_id to prev_run_id.
    """
    linked = order.where(F.col("prev_run_id").isNotNull())
    cur = gold.join(linked.select("run_id"), "run_id")
    prev = gold.withColumnRenamed("run_id", "prev_run_id").join(linked, "prev_run_id").drop("prev_run_id")
    diff = _snapshot_diff(cur, prev, ["run_id", *keys], [value]).join(linked, "run_id")
    now, before = F.coalesce(f"c_{value}", F.lit(0)), F.coalesce(f"p_{value}", F.lit(0))
    return diff.select(
        "run_id", "prev_run_id", *keys,
        before.cast("bigint").alias(f"previous_{value}"), now.cast("bigint").alias(value),
        (now - before).cast("bigint").alias("change"),
    ).where(F.col("change") != 0)


def freshness_by_country(landed: DataFrame, runs: DataFrame) -> DataFrame:
    """Per country of the latest valid records: breweries, how many of them the last run landed, and the share."""
    latest = latest_valid_records(landed, runs)
    last = latest_run_id(runs_in_both(landed, runs))
    return latest.groupBy("country").agg(
        F.count(F.lit(1)).alias("breweries"),
        F.count(F.when(F.col("run_id") == last, 1)).alias("from_last_run"),
    ).withColumn("share", (F.col("from_last_run") / F.col("breweries")).cast("double"))
