"""Upkeep of the archive and publication of checked runs. All records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pagelake.plans import archive, publishing
from pagelake.sources import versions
from pagelake.sources.tables import harvest_runs, landed_records, page_responses
from pagelake.spec import LANDED_SCHEMA

DAY = dt.datetime(2026, 5, 1, 12)


def landed(run: int, ids: range, file: str = "p1", hours: int = 0, **values) -> list[tuple]:
    record = {"name": "n", "brewery_type": "micro", "country": "Chile"} | values
    given = {"source_file": file, "page": 1, "run_id": run, "landed_at": DAY + dt.timedelta(hours=hours)}
    return [tuple(({"id": f"b{i}"} | record | given).get(f) for f in LANDED_SCHEMA.names) for i in ids]


def truncated(run: int) -> tuple:
    return (None,) * 16 + ("p2", 2, run, DAY)


@pytest.fixture
def runs(spark):
    rows = [(i, DAY + dt.timedelta(hours=3 - i if i < 3 else i)) for i in range(1, 9)]
    return spark.createDataFrame(rows, "run_id long, scheduled_at timestamp")  # run 2 comes before run 1


def test_only_runs_that_pass_are_published(spark, runs, scratch):
    rows = landed(2, range(10)) + landed(1, range(9)) + landed(3, range(8)) + landed(4, range(20)) + [truncated(4)]
    first = spark.createDataFrame(rows + landed(99, range(3)), LANDED_SCHEMA)
    alerts: list[str] = []
    found = publishing.publish_checked_runs(first, runs, scratch, alert=alerts.append)
    order = {r.run_id: (r.silver_rows, r.truncated_files, r.published, r.current_run_id) for r in found.collect()}
    # run 1 has exactly 90% of run 2; run 3 has less than 90% of run 1
    assert order == {2: (10, 0, True, 2), 1: (9, 0, True, 1), 3: (8, 0, False, 1), 4: (20, 1, False, 1)}
    assert [a.split(" is ")[0] for a in alerts] == ["run 3", "run 4"] and "truncated" in alerts[1]
    assert publishing.read_silver(spark, scratch).count() == 9

    more = first.unionByName(spark.createDataFrame(landed(5, range(4), country=None) + landed(6, range(30)), LANDED_SCHEMA))
    again = publishing.publish_checked_runs(more, runs, scratch, alert=alerts.append)
    assert {r.run_id: r.published for r in again.collect()} == {2: True, 1: True, 3: False, 4: False, 5: False, 6: True}
    assert publishing.published_run(spark, scratch) == 6 and publishing.read_silver(spark, scratch).count() == 30
    assert publishing.publish_checked_runs(more, runs, scratch, alert=alerts.append).count() == 6 and len(alerts) == 3


def test_silver_files_do_not_multiply_with_the_runs(spark, runs, scratch):
    rows = [row for run in range(1, 9) for row in landed(run, range(4)) + landed(run, range(4, 8), country="Peru")]
    publishing.publish_checked_runs(spark.createDataFrame(rows, LANDED_SCHEMA), runs, scratch)
    folders = {os.path.relpath(at, scratch).split(os.sep, 2)[2] for at, _, files in os.walk(f"{scratch}/versions") if any(f.endswith(".parquet") for f in files)}
    assert folders == {"country=Chile", "country=Peru"}
    assert sorted(r.id for r in publishing.read_silver(spark, scratch).collect()) == [f"b{i}" for i in range(8)]


def test_nothing_is_published_before_a_run_passes(spark, runs, scratch):
    found = publishing.publish_checked_runs(spark.createDataFrame([truncated(2)], LANDED_SCHEMA), runs, scratch)
    assert found.first().current_run_id is None and publishing.read_silver(spark, scratch).count() == 0


def test_logged_pages_are_added_once(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    responses, stored = page_responses(spark, tables), landed_records(spark, tables)
    pages = archive.extend_archive(responses, stored, scratch)
    added = archive.read_additions(spark, scratch)
    assert pages > 0 and added.schema.names == LANDED_SCHEMA.names
    assert added.select("run_id", "page").distinct().count() == pages
    assert added.join(stored, ["run_id", "page"], "left_semi").count() == 0
    rows = added.count()
    assert archive.extend_archive(responses, stored, scratch) == 0 and archive.read_additions(spark, scratch).count() == rows


def test_compaction_drops_copies_only(spark, scratch):
    rows = landed(1, range(5)) * 2 + landed(1, range(3), hours=13) + [truncated(1), truncated(1)] + landed(2, range(2), name=None)
    old = spark.createDataFrame(rows, LANDED_SCHEMA).repartition(3)
    days = {str(r.landed_on): (r.page_files, r.rows, r.copies_dropped) for r in archive.compact_archive(old, scratch).collect()}
    assert days == {"2026-05-01": (3, 8, 6), "2026-05-02": (1, 3, 0)}
    kept = archive.read_compacted(spark, scratch)
    assert sorted(map(str, kept.collect())) == sorted(set(map(str, old.collect())))
    assert all(r.copies_dropped == 0 for r in archive.compact_archive(kept, scratch).collect())


def test_unpublished_versions_are_never_read(spark, scratch):
    for number, publish in ((1, True), (2, False)):
        version = versions.new_version()
        versions.write_version(spark.createDataFrame([(number,)], "n int"), scratch, version)
        if publish:
            versions.publish(spark, scratch, version)
    assert [r.n for r in versions.read_current(spark, scratch, "n int").collect()] == [1]


def test_runs_of_a_table_folder(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    found = publishing.publish_checked_runs(landed_records(spark, tables), harvest_runs(spark, tables), scratch).collect()
    assert found and all((r.current_run_id == r.run_id) == r.published for r in found)
