"""The run cut-off against a plain-Python walk over generated response logs."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pagelake.operators import responses as resp

SCHEMA = "response_id bigint, run_id bigint, page int, attempt int, http_status int, body string"

# Response bodies with their kind; the record arrays are made up for the test.
ANSWERS = [
    (200, json.dumps([{"id": "a"}, {"id": "b"}]), "data", 2),
    (200, json.dumps([{"id": "c"}]), "data", 1),
    (200, "[]", "end", None),
    (200, "null", "end", None),
    (200, "{}", "end", None),
    (200, '{"message":"x"}', "error", None),
    (500, '{"message":"x"}', "error", None),
    (None, None, "error", None),
    (200, '[{"id":', "error", None),
]

LOG = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 6), st.integers(1, 2), st.integers(0, len(ANSWERS) - 1), st.booleans()),
    min_size=0,
    max_size=30,
)


def brute_force(entries):
    latest = {}
    for run, page, attempt, answer, _ in entries:
        key = (run, page)
        if key not in latest or attempt > latest[key][0]:
            latest[key] = (attempt, answer)
    out = {}
    for run in {e[0] for e in entries}:
        page, records = 1, 0
        while (run, page) in latest and ANSWERS[latest[(run, page)][1]][2] == "data":
            records += ANSWERS[latest[(run, page)][1]][3]
            page += 1
        reason = ANSWERS[latest[(run, page)][1]][2] if (run, page) in latest else "missing"
        out[run] = (page, reason, page - 1, records)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(entries=LOG)
def test_cutoff_matches_a_walk_over_pages(spark, entries):
    unique = {}
    for run, page, attempt, answer, replay in entries:
        unique.setdefault((run, page, attempt), (run, page, attempt, answer, replay))
    entries = list(unique.values())
    rows = []
    for i, (run, page, attempt, answer, replay) in enumerate(entries):
        status, body, _, _ = ANSWERS[answer]
        row = (i, run, page, attempt, status, body)
        rows.extend([row, row] if replay else [row])
    got = {r.run_id: (r.cutoff_page, r.end_reason, r.accepted_pages, r.records)
           for r in resp.cutoff_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_force(entries)
