"""Properties of the silver and gold rules on generated record sets, against a plain-Python version."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagelake.operators import clean, summary
from pagelake.spec import BREWERIES, RECORD_COLUMNS

TEXT = st.sampled_from([None, "", " ", "a", "b", " a", "a ", "\ta", "A", "é", "z"])
NUMBER = st.sampled_from([None, -1.5, 0.0, 2.25])
IDS = st.sampled_from([None, "1", "2", "3", "10"])


def record():
    fields = {c: (NUMBER if c in ("longitude", "latitude") else TEXT) for c in RECORD_COLUMNS}
    fields["id"] = IDS
    return st.fixed_dictionaries(fields).map(lambda d: tuple(d[c] for c in RECORD_COLUMNS))


def _key(row):
    return tuple((v is None, v if v is not None else 0) if isinstance(v, float) or v is None else (False, v.encode("utf-8")) for v in row[1:])


def brute_force_silver(rows):
    kept = [r for r in rows if r[RECORD_COLUMNS.index("country")] is not None and r[RECORD_COLUMNS.index("brewery_type")] is not None]
    best = {}
    for r in kept:
        if r[0] not in best or _key(r) < _key(best[r[0]]):
            best[r[0]] = r
    out = []
    ci = RECORD_COLUMNS.index("country")
    for r in best.values():
        c = r[ci].strip(" ") or None
        out.append(r[:ci] + (c,) + r[ci + 1 :])
    return sorted(out, key=repr)


RECORDS = st.lists(record(), min_size=0, max_size=25)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=RECORDS, parts=st.integers(1, 5), seed=st.integers(0, 1000))
def test_silver_matches_brute_force_and_ignores_order_and_split(spark, rows, parts, seed):
    df = spark.createDataFrame(rows, BREWERIES.schema)
    shuffled = df.orderBy(F.rand(seed)).repartition(parts)
    silver = clean.curate(shuffled)
    got = sorted((tuple(r) for r in silver.collect()), key=repr)
    assert got == brute_force_silver(rows)
    ids = [r[0] for r in got]
    assert len(ids) == len(set(ids))


@SETTINGS
@given(rows=RECORDS)
def test_gold_sums_to_silver_and_repeats_change_nothing(spark, rows):
    df = spark.createDataFrame(rows, BREWERIES.schema)
    silver = clean.curate(df)
    gold = summary.gold(silver)
    total = gold.agg(F.sum("count")).first()[0] or 0
    assert total == silver.count()
    doubled = clean.curate(df.unionByName(df))
    assert doubled.exceptAll(silver).count() == 0 and silver.exceptAll(doubled).count() == 0


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(record(), min_size=1, max_size=30), size=st.integers(1, 7))
def test_gold_does_not_depend_on_page_size(spark, rows, size):
    import json

    from pagelake.plans.jobs import gold_per_run_from_responses

    records = [dict(zip(RECORD_COLUMNS, r)) for r in rows]

    def log(per_page):
        chunks = [records[i : i + per_page] for i in range(0, len(records), per_page)] + [[]]
        return spark.createDataFrame(
            [(1000 * per_page + n, 1, n, 1, 200, json.dumps(c)) for n, c in enumerate(chunks, start=1)],
            "response_id bigint, run_id bigint, page int, attempt int, http_status int, body string",
        )

    one = sorted(map(tuple, gold_per_run_from_responses(log(len(records))).collect()), key=repr)
    other = sorted(map(tuple, gold_per_run_from_responses(log(size)).collect()), key=repr)
    assert one == other
