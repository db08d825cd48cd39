"""Run ordering, merges and history built one run at a time agree with the batch results."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from pagelake.operators import runs as ops
from pagelake.plans import merging
from pagelake.sources import versions
from pagelake.sources.tables import harvest_runs, landed_records


def _tables(spark, data_root, name="sf0.001"):
    folder = os.path.join(data_root, name)
    return landed_records(spark, folder), harvest_runs(spark, folder)


def test_number_in_order_is_a_dense_global_numbering(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"))
        numbered = ops.number_in_order(df, ["k"], "seq").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    by_key = sorted((r.k, r.seq) for r in numbered)
    assert [seq for _, seq in by_key] == list(range(1, 5001))


def test_with_previous_links_each_run_to_the_one_before(spark):
    t = dt.datetime(2026, 3, 1)
    runs = spark.createDataFrame(
        [(3, t + dt.timedelta(hours=1)), (1, t), (2, t), (4, t + dt.timedelta(hours=2))],
        "run_id bigint, scheduled_at timestamp",
    )
    linked = ops.with_previous(runs, ops.RUN_ORDER, "run_id", "prev_run_id").collect()
    assert sorted((r.run_id, r.prev_run_id) for r in linked) == [(1, None), (2, 1), (3, 2), (4, 3)]


def test_history_merged_run_by_run_equals_batch_history(spark, data_root):
    landed, runs = _tables(spark, data_root)
    versions = ops.run_versions(landed, runs).persist()
    batch = ops.version_history(versions)
    order = [r.run_id for r in versions.select(*ops.RUN_ORDER).distinct().orderBy(*ops.RUN_ORDER).collect()]
    history = ops.single_runs(versions.where("false"))
    for run_id in order:
        new = ops.single_runs(versions.where(F.col("run_id") == run_id))
        history = ops.join_stretches(history.unionByName(new)).drop("valid_to").checkpoint()
    history = ops.join_stretches(history).select(*batch.columns)
    assert history.exceptAll(batch).count() == 0 and batch.exceptAll(history).count() == 0
    versions.unpersist()


def test_merging_runs_in_steps_equals_merging_all_at_once(spark, data_root, scratch):
    landed, runs = _tables(spark, data_root)
    expected = ops.latest_valid_records(landed, runs)
    run_ids = sorted(r.run_id for r in landed.select("run_id").distinct().collect())
    later = run_ids[len(run_ids) // 2 :]
    root = os.path.join(scratch, "silver")
    assert merging.update_silver(landed.where(F.col("run_id").isin(later)), runs, root, buckets=4) > 0
    assert merging.update_silver(landed, runs, root) > 0
    assert merging.update_silver(landed, runs, root) == 0
    merged = merging.read_silver(spark, root)
    assert merged.exceptAll(expected).count() == 0 and expected.exceptAll(merged).count() == 0


def test_late_files_of_merged_runs_are_merged(spark, data_root, scratch):
    landed, runs = _tables(spark, data_root)
    on_time = landed.where(F.crc32(F.encode("source_file", "utf-8")) % 3 != 0)
    silver, history = os.path.join(scratch, "silver"), os.path.join(scratch, "history")
    for files in (on_time, landed):
        assert merging.update_silver(files, runs, silver, buckets=4) > 0
        assert merging.update_history(files, runs, history, buckets=4) > 0
    for got, want in (
        (merging.read_silver(spark, silver), ops.latest_valid_records(landed, runs)),
        (merging.read_history(spark, history), ops.version_history(ops.run_versions(landed, runs))),
    ):
        assert got.columns == want.columns
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_merge_rewrites_only_the_buckets_it_has_ids_of(spark, data_root, scratch):
    landed, runs = _tables(spark, data_root)
    root = os.path.join(scratch, "silver")
    merging.merge_latest(landed, runs, root, buckets=8)
    before = {r.entry: r.version for r in versions.current_versions(spark, root).collect()}
    merging.merge_latest(landed.where(F.col("id") == landed.where("id IS NOT NULL AND country IS NOT NULL").first().id), runs, root)
    after = {r.entry: r.version for r in versions.current_versions(spark, root).collect()}
    assert len(before) == len(after) == 8 and sum(before[k] != after[k] for k in before) == 1


def test_churn_counts_set_differences(spark):
    t = dt.datetime(2026, 3, 1)
    runs = spark.createDataFrame(
        [(1, t), (2, t + dt.timedelta(hours=1)), (3, t + dt.timedelta(hours=2)), (9, t + dt.timedelta(hours=3))],
        "run_id bigint, scheduled_at timestamp",
    )
    landed = spark.createDataFrame(
        [(1, "a"), (1, "b"), (1, "b"), (2, "b"), (2, "c"), (2, None), (3, "a"), (3, "b"), (3, "c"), (3, "d")],
        "run_id bigint, id string",
    )
    got = sorted(tuple(r) for r in ops.churn(landed, runs).collect())
    assert got == [(2, 1, 2, 1, 1), (3, 2, 4, 2, 0)]


def test_type_transitions_follow_each_ids_runs(spark):
    t = dt.datetime(2026, 3, 1)
    runs = spark.createDataFrame([(r, t + dt.timedelta(hours=r)) for r in range(1, 5)], "run_id bigint, scheduled_at timestamp")
    landed = spark.createDataFrame(
        [(1, "a", "micro"), (2, "a", "closed"), (3, "a", None), (4, "a", "micro"), (1, "b", "micro"), (2, "b", "closed"),
         (2, "b", "brewpub")],
        "run_id bigint, id string, brewery_type string",
    )
    got = sorted(tuple(r) for r in ops.type_transitions(landed, runs).collect())
    assert got == [("closed", "micro", 1, 1), ("micro", "brewpub", 1, 1), ("micro", "closed", 1, 1)]


def test_stored_history_merged_as_runs_land_equals_batch_history(spark, data_root, scratch):
    landed, runs = _tables(spark, data_root)
    expected = ops.version_history(ops.run_versions(landed, runs))
    order = [r.run_id for r in ops.runs_in_both(landed, runs).orderBy(*ops.RUN_ORDER).collect()]
    root = os.path.join(scratch, "history")
    assert merging.update_history(landed.where(F.col("run_id").isin(order[:2])), runs, root, buckets=4) > 0
    assert merging.update_history(landed.where(F.col("run_id").isin(order[:3])), runs, root, buckets=4) > 0
    assert merging.update_history(landed, runs, root) > 0
    assert merging.update_history(landed, runs, root) == 0
    got = merging.read_history(spark, root)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_stored_history_rebuilds_when_an_older_run_arrives(spark, data_root, scratch):
    landed, runs = _tables(spark, data_root)
    expected = ops.version_history(ops.run_versions(landed, runs))
    order = [r.run_id for r in ops.runs_in_both(landed, runs).orderBy(*ops.RUN_ORDER).collect()]
    root = os.path.join(scratch, "history")
    merging.update_history(landed.where(F.col("run_id") != order[1]), runs, root)
    merging.update_history(landed, runs, root)
    got = merging.read_history(spark, root)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_undoing_a_run_equals_never_merging_it(spark, data_root, scratch):
    landed, runs = _tables(spark, data_root)
    bad = ops.runs_in_both(landed, runs).orderBy(F.desc("scheduled_at"), F.desc("run_id")).first()["run_id"]
    only_there = landed.where(F.col("run_id") == bad).limit(1).withColumns({"id": F.lit("new"), "country": F.lit("Peru"), "brewery_type": F.lit("bar")})
    archive = landed.unionByName(only_there).checkpoint()
    merging.update_silver(archive, runs, scratch, buckets=4)
    changes = {r.id: r.change for r in merging.undo_run(archive, runs, scratch, bad).collect()}
    assert changes["new"] == "removed" and "restored" in changes.values()
    assert merging.undo_run(archive, runs, scratch, bad).count() == 0
    late = landed.where(F.col("run_id") == bad).withColumn("source_file", F.lit("late.json"))
    assert merging.update_silver(late, runs, scratch) == 0
    got, want = merging.read_silver(spark, scratch), ops.latest_valid_records(landed.where(F.col("run_id") != bad), runs)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_late_files_count_earlier_landings_of_later_runs(spark):
    t = dt.datetime(2026, 3, 1, 6, 0)
    h = dt.timedelta(hours=1)
    runs = spark.createDataFrame(
        [(1, t, t), (2, t + 2 * h, t + 2 * h), (3, t + 30 * h, t + 30 * h), (4, t + 80 * h, t + 80 * h), (5, t, None)],
        "run_id bigint, scheduled_at timestamp, started_at timestamp",
    )
    files = [
        (1, "p1", t + 0.1 * h), (1, "p2", t + 50 * h), (1, "p3", t + 90 * h),
        (2, "p1", t + 2.5 * h), (2, "p2", t + 49 * h), (3, "p1", t + 30.2 * h), (3, "p2", t + 31.5 * h),
        (4, "p1", t + 80.1 * h), (5, "p1", t + 99 * h),
    ]
    landed = spark.createDataFrame(
        [(r, f, at) for r, f, at in files for _ in range(2)], "run_id bigint, source_file string, landed_at timestamp"
    )
    start = {1: t, 2: t + 2 * h, 3: t + 30 * h, 4: t + 80 * h}
    expected = sorted(
        (r, f, at, (at - start[r]).total_seconds() / 60,
         sum(1 for r2, _, at2 in files if r2 in start and start[r2] > start[r] and at2 < at))
        for r, f, at in files
        if r in start and at > start[r] + h
    )
    got = sorted(tuple(row) for row in ops.late_files(landed, runs).collect())
    assert [g[:2] + g[3:] for g in got] == [e[:2] + e[3:] for e in expected]
    assert [g[2] for g in got] == [e[2] for e in expected]
