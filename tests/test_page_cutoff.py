"""Page classification and the run cut-off on hand-made response sequences.

Every response below is made up for the test.
"""

from __future__ import annotations

import json

import pytest

from pyspark.sql import functions as F

from pagelake.functions.pages import error_kind, page_kind
from pagelake.operators import responses as resp
from pagelake.plans import jobs
from pagelake.sources.storage import read_page_texts

SCHEMA = "response_id bigint, run_id bigint, page int, attempt int, http_status int, body string"


def page(n: int) -> str:
    return json.dumps([{"id": f"r{i}", "name": f"n{i}", "brewery_type": "micro", "country": "Chile"} for i in range(n)])


P50, P7 = page(50), page(7)


def log(spark, run_id: int, answers: list[tuple[int | None, str | None]]):
    rows = [(run_id * 1000 + i, run_id, i, 1, status, body) for i, (status, body) in enumerate(answers, start=1)]
    return spark.createDataFrame(rows, SCHEMA)


CASES = [
    ("ends on []", [(200, P50), (200, P50), (200, P7), (200, "[]")], 4, "end", 107),
    ("empty listing", [(200, "[]")], 1, "end", 0),
    ("short page is not the end", [(200, P50), (200, P7), (200, P50), (200, "[]")], 4, "end", 107),
    ("early end", [(200, P50), (200, "[]"), (200, P50), (200, "[]")], 2, "end", 50),
    ("object end", [(200, P50), (200, " {} ")], 2, "end", 50),
    ("null end", [(200, P50), (200, "null")], 2, "end", 50),
    ("server error", [(200, P50), (500, '{"message":"x"}'), (200, P50), (200, "[]")], 2, "error", 50),
    ("not json", [(200, P50), (200, "<html>down</html>"), (200, "[]")], 2, "error", 50),
    ("stuck", [(200, '{"message":"x"}'), (200, '{"message":"x"}')], 1, "error", 0),
    ("timeout", [(200, P50), (None, None)], 2, "error", 50),
    ("gap", [(200, P50), (200, P50)], 3, "missing", 100),
]


@pytest.mark.parametrize("label,answers,cutoff,reason,records", CASES, ids=[c[0] for c in CASES])
def test_cutoff(spark, label, answers, cutoff, reason, records):
    report = resp.cutoff_report(log(spark, 7, answers)).collect()
    assert [(r.cutoff_page, r.end_reason, r.accepted_pages, r.records) for r in report] == [
        (cutoff, reason, cutoff - 1, records)
    ]


def test_highest_attempt_wins_and_replays_collapse(spark):
    rows = [
        (1, 9, 1, 1, 200, P50),
        (2, 9, 2, 1, 503, "<html/>"),
        (3, 9, 2, 2, 200, P7),
        (3, 9, 2, 2, 200, P7),
        (4, 9, 3, 1, 200, "[]"),
    ]
    df = spark.createDataFrame(rows[::-1], SCHEMA)
    report = resp.cutoff_report(df).first()
    assert (report.cutoff_page, report.end_reason, report.records) == (3, "end", 57)
    failed = resp.failed_responses(df).collect()
    assert [(r.response_id, r.kind, r.recovered) for r in failed] == [(2, "http", True)]


def test_error_kinds(spark):
    rows = [(None, None), (429, "{}"), (200, "[{"), (200, '{"message":"x"}'), (200, "[]"), (200, "[1]"), (200, "null")]
    df = spark.createDataFrame(rows, "http_status int, body string")
    got = [(r[0], r[1]) for r in df.select(page_kind("http_status", "body"), error_kind("http_status", "body")).collect()]
    assert got == [
        ("error", "timeout"),
        ("error", "http"),
        ("error", "unparsable"),
        ("error", "not_array"),
        ("end", None),
        ("data", None),
        ("end", None),
    ]


def test_ingest_raises_before_writing_when_a_run_ends_on_an_error(spark, scratch):
    df = log(spark, 3, [(200, P50), (500, "{}"), (200, P50), (200, "[]")])
    with pytest.raises(jobs.PageError):
        jobs.ingest(df, f"{scratch}/bronze")
    report = jobs.ingest(df, f"{scratch}/bronze", on_error="stop")
    assert report.rows == {"pages": 1, "records": 50}


def test_ingest_replaces_stale_pages_and_keeps_text(spark, scratch):
    bronze = f"{scratch}/bronze"
    jobs.ingest(log(spark, 1, [(200, P50), (200, P50), (200, P7), (200, "[]")]), bronze, partition_by=("page",))
    text = ' [ {"id": "x\\u00e9", "name": "spaced"} ]\n'
    jobs.ingest(log(spark, 2, [(200, text), (200, P50), (200, "[]")]), bronze, partition_by=("page",))
    stored = read_page_texts(spark, bronze).orderBy("page").collect()
    assert [r.page for r in stored] == [1, 2]
    assert stored[0].body == text


def test_shifted_and_short_pages(spark):
    first = json.dumps([{"id": "a"}, {"id": "b"}])
    second = json.dumps([{"id": "b"}, {"id": None}, {"name": "no id"}])
    df = log(spark, 5, [(200, first), (200, second), (200, "[]")])
    shifted = resp.shifted_records(df).collect()
    assert [(r.id, r.pages, r.occurrences) for r in shifted] == [("b", [1, 2], 2)]
    runs = spark.createDataFrame([(5, 50)], "run_id bigint, per_page int")
    short = resp.short_pages(df, runs).collect()
    assert [(r.page, r.records) for r in short] == [(1, 2)]


def test_retry_outcomes(spark):
    rows = [
        (1, 4, 1, 1, 503, "<html/>"), (2, 4, 1, 2, 200, P7),
        (3, 4, 2, 1, 500, "{}"), (4, 4, 2, 2, 500, "{}"),
        (5, 4, 3, 1, 200, P7), (6, 4, 3, 2, 200, "[]"),
        (7, 4, 4, 1, 200, "[]"),
    ]
    got = [tuple(r) for r in resp.retry_outcomes(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert got == [(4, 3, 1, 1)]


def test_page_size_profile(spark):
    df = log(spark, 8, [(200, page(3)), (200, page(2)), (200, page(4)), (200, page(1)), (200, "[]")])
    runs = spark.createDataFrame([(8, 3)], "run_id bigint, per_page int")
    got = [tuple(r) for r in resp.page_size_profile(df, runs).collect()]
    assert got == [(8, 3, 4, 1, 1, 1)]


def test_a_body_must_be_one_json_value(spark):
    bodies = ['[{"id":"a"}] trailing', "[{'id':'a'}]", "[] x", "{} x", '[{"id":"it\'s"}]', "[] []", '[{"id":"a","id":"b"}]', ' [] ']
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    kinds = [r[0] for r in df.orderBy("i").select(page_kind(F.lit(200), "body")).collect()]
    assert kinds == ["error", "error", "error", "error", "data", "error", "data", "end"]
