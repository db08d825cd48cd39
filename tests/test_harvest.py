"""From the service to gold in one call. All answers are made up for the tests."""

from __future__ import annotations

import json

import pytest

from pagelake.plans import harvest
from pagelake.sources.fetch import IncompleteListing
from tests.test_rest_source import records, serve


def test_complete_listings_reach_gold_and_broken_ones_touch_nothing(spark, tmp_path):
    lake, quiet = str(tmp_path / "lake"), {"backoffSeconds": "0", "retries": "1"}
    mixed = json.dumps([{"id": "x", "country": " Peru ", "brewery_type": "nano"}, None, 5, {"id": "y", "country": None, "brewery_type": "bar"}])
    good = serve(str(tmp_path / "good"), {1: (200, records(3)), 2: (200, mixed), 3: (200, "[]")})
    other = serve(str(tmp_path / "other"), {1: (200, records(2)), 2: (200, "{}")})
    reports = harvest.api_to_gold(spark, {"a": good, "b": other}, lake, **quiet)
    rows = {report.stage: report.rows for report in reports}
    assert rows["ingest"] == {"pages": 3, "records": 9} and rows["curate"] == {"silver": 6} and rows["summarise"] == {"gold": 3}
    before = sorted(map(tuple, harvest.read_gold(spark, lake).collect()))
    assert before == [("a", "Chile", "micro", 3), ("a", "Peru", "nano", 1), ("b", "Chile", "micro", 2)]

    # the next refresh: one listing breaks off, the other is shorter than before
    broken = serve(str(tmp_path / "broken"), {1: (200, records(9)), 2: (503, "busy"), 3: (200, "[]")})
    shorter = serve(str(tmp_path / "shorter"), {1: (200, records(1)), 2: (200, "[]")})
    with pytest.raises(IncompleteListing, match="a: page 2 is error"):
        harvest.api_to_gold(spark, {"a": broken, "b": shorter}, lake, **quiet)
    after = sorted(map(tuple, harvest.read_gold(spark, lake).collect()))
    assert after == [*before[:2], ("b", "Chile", "micro", 1)]
    assert harvest.read_silver(spark, lake).where("listing = 'a'").count() == 4


def test_files_do_not_multiply_with_listings_and_pages(spark, tmp_path):
    lake = tmp_path / "lake"
    urls = {f"l{n}": serve(str(tmp_path / f"l{n}"), {**{p: (200, records(2, f"{n}-{p}-")) for p in range(1, 9)}, 9: (200, "[]")}) for n in range(6)}
    harvest.api_to_gold(spark, urls, str(lake), retries="0")
    pages = harvest.read_bronze(spark, str(lake)).collect()
    assert sorted((r.listing, r.page, r.body) for r in pages) == [(f"l{n}", p, records(2, f"{n}-{p}-")) for n in range(6) for p in range(1, 9)]
    assert len([*(lake / "bronze" / "versions").rglob("*.parquet")]) < len(pages) / 2
    assert {at.parent.name for at in (lake / "silver" / "versions").rglob("*.parquet")} == {"country=Chile"}
    assert sorted(map(tuple, harvest.read_gold(spark, str(lake)).collect())) == [(f"l{n}", "Chile", "micro", 16) for n in range(6)]


def test_nothing_is_written_when_every_listing_breaks_off(spark, tmp_path):
    url = serve(str(tmp_path / "down"), {1: (500, "{}"), 2: (500, "{}")})
    with pytest.raises(IncompleteListing):
        harvest.api_to_gold(spark, {"a": url}, str(tmp_path / "lake"), pages="2", backoffSeconds="0", retries="0")
    assert not (tmp_path / "lake").exists()
    assert harvest.read_gold(spark, str(tmp_path / "lake")).count() == 0
