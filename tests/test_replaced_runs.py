"""What a rerun replaces: its own runs, whole, and nothing else. All answers are made up for the tests."""

from __future__ import annotations

from pagelake.plans import jobs, recycling, standardising
from pagelake.sources.storage import read_page_texts
from pagelake.spec import LANDED_SCHEMA

PAGE = '[{"id": "a", "country": "Chile", "brewery_type": "nano"}]'
LOG = "response_id long, run_id long, page int, attempt int, http_status int, body string"


def answers(spark, run: int, pages: int, body: str = PAGE):
    rows = [(run * 100 + p, run, p, 1, 200, body) for p in range(1, pages + 1)]
    return spark.createDataFrame([*rows, (run * 100, run, pages + 1, 1, 200, "[]")], LOG)


def test_ingest_replaces_only_the_runs_it_is_given(spark, scratch):
    bronze = f"{scratch}/bronze"
    for run, pages in ((1, 3), (2, 2), (1, 1)):
        jobs.ingest(answers(spark, run, pages), bronze)
    assert sorted((r.run_id, r.page) for r in read_page_texts(spark, bronze).collect()) == [(1, 1), (2, 1), (2, 2)]


def test_a_run_without_gold_loses_its_old_gold(spark, scratch):
    jobs.refresh_runs(answers(spark, 1, 1).unionByName(answers(spark, 2, 1)), scratch)
    assert jobs.read_gold_per_run(spark, scratch).count() == 2
    jobs.refresh_runs(answers(spark, 1, 1, '[{"id": "a"}, null, 5]'), scratch)
    assert [r.run_id for r in jobs.read_gold_per_run(spark, scratch).collect()] == [2]


def test_missing_countries_come_from_the_place_if_it_agrees(spark, scratch):
    def row(id, country, city, kind="bar"):
        given = {"id": id, "country": country, "city": city, "state_province": "S", "brewery_type": kind, "run_id": 1, "page": 1}
        return tuple(given.get(c) for c in LANDED_SCHEMA.names)

    rows = [row("a", "Peru ", "X"), row("b", "Peru", "X"), row("c", "peru", "X"), row("d", "Peru", "Y"), row("e", "Chile", "Y")]
    rows += [row("new", None, "X"), row("tie", None, "Y"), row("far", None, "Z"), row("a", None, "X"), row("typeless", None, "X", None)]
    landed = spark.createDataFrame(rows, LANDED_SCHEMA)
    for _ in range(2):  # a repeated call changes nothing
        assert recycling.recycle_countries(landed, scratch).rows == {"repaired": 1, "quarantine": 2, "silver": 6}
        assert [(r.id, r.country) for r in recycling.read_repaired(spark, scratch).collect()] == [("new", "Peru")]
        assert {r.id for r in recycling.read_quarantine(spark, scratch).collect()} == {"tie", "far"}
        assert recycling.read_silver(spark, scratch).count() == 6


def test_silver_gets_one_spelling_per_country_and_type(spark, scratch):
    def row(id, country, kind):
        return tuple({"id": id, "country": country, "brewery_type": kind}.get(c) for c in LANDED_SCHEMA.names)

    rows = [row("a", "Peru", "bar"), row("b", "\tPeru", "Bar"), row("c", "peru", " bar\u00a0"), row("d", "Österreich", "nano"), row("e", "österreich", "nano")]
    rows += [row("f", "Austria", "nano"), row("g", "\u00a0", "\t"), row("h", "  ", "nano"), row(None, "PERU ", "bar"), row("gone", None, "bar")]
    want = [("Austria", "nano", 1), ("None", "None", 1), ("None", "nano", 1), ("Peru", "bar", 4), ("Österreich", "nano", 2)]
    landed = spark.createDataFrame(rows, LANDED_SCHEMA)
    assert standardising.standardise(landed, scratch).rows == {"silver": 9, "gold": 5, "spellings": 8}
    assert sorted((str(r.country), str(r.brewery_type), r["count"]) for r in standardising.read_gold(spark, scratch).collect()) == want
    standards = {(r.field, r.spelling): r.standard for r in standardising.read_spellings(spark, scratch).collect()}
    assert standards["country", "\tPeru"] == standards["country", "peru"] == "Peru" and standards["brewery_type", "\t"] is None
    again = standardising.standardised(standardising.read_silver(spark, scratch))
    assert again.count() == 9 and standardising.replaced_spellings(again).isEmpty()
