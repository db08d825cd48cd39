"""The paged API source, driven through stored responses (no network, no server)."""

from __future__ import annotations

import json
import os

import pytest

from pagelake.sources import rest
from pagelake.sources.fetch import IncompleteListing, accepted_fetch, fetch_pages


def serve(folder: str, answers: dict[int, tuple[int, str]]) -> str:
    """Stores answers as the file transport reads them; returns the listing URL."""
    for page, (status, body) in answers.items():
        target = os.path.join(folder, f"page={page}", f"status={status}")
        os.makedirs(target)
        with open(os.path.join(target, "part-00000.txt"), "w", encoding="utf-8") as fh:
            fh.write(body + "\n")
    return f"file://{folder}"


def records(n: int, prefix: str = "r") -> str:
    return json.dumps([{"id": f"{prefix}{i}", "name": "x", "brewery_type": "micro", "country": "Chile"} for i in range(n)])


def test_end_is_found_by_doubling_and_bisection(scratch):
    url = serve(scratch, {**{p: (200, records(5, f"p{p}-")) for p in range(1, 12)}, 12: (200, "[]"), 13: (200, "[]")})
    client = rest.Client(url, {})
    assert rest.find_end(client, 1000) == 12


def test_find_end_stops_on_a_stuck_listing(scratch):
    url = serve(scratch, {p: (200, '{"message":"Invalid page"}') for p in range(1, 5)})
    assert rest.find_end(rest.Client(url, {}), 1000) == 1


def test_fetch_in_parallel_and_cut_off(spark, scratch):
    answers = {1: (200, records(3, "a")), 2: (200, records(2, "b")), 3: (503, "<html/>"), 4: (200, records(3, "c")), 5: (200, "[]")}
    url = serve(scratch, answers)
    pages = fetch_pages(spark, [url], pagesPerPartition="2", retries="0", pages="5")
    assert sorted((r.page, r.http_status) for r in pages.collect()) == [(1, 200), (2, 200), (3, 503), (4, 200), (5, 200)]
    accepted = accepted_fetch(pages, on_error="stop").collect()
    assert sorted((r.page, r.records) for r in accepted) == [(1, 3), (2, 2)]


def test_many_listings_at_once(spark, scratch):
    first = serve(os.path.join(scratch, "one"), {1: (200, records(2)), 2: (200, "[]")})
    second = serve(os.path.join(scratch, "two"), {1: (200, records(4)), 2: (200, records(1)), 3: (200, "null")})
    accepted = accepted_fetch(fetch_pages(spark, [first, second])).collect()
    got = sorted((r.listing.rsplit("/", 1)[1], r.page, r.records) for r in accepted)
    assert got == [("one", 1, 2), ("two", 1, 4), ("two", 2, 1)]


def test_stored_pages_share_files_and_listings_share_partitions(spark, scratch, monkeypatch):
    pages = {**{p: records(1, f"{p}\u2028 ") for p in range(1, 203)}, 203: "[]"}
    for part in range(3):
        os.makedirs(os.path.join(scratch, f"pages={part}"))
        with open(os.path.join(scratch, f"pages={part}", "part.json"), "w", encoding="utf-8") as fh:
            fh.writelines(json.dumps({"page": p, "status": 200, "body": b}, ensure_ascii=False) + "\n" for p, b in pages.items() if p // 100 == part)
    monkeypatch.setattr(rest, "LISTING_PARTITIONS", 2)
    urls = [f"file://{scratch}", f"file://{scratch}/", f"file://{scratch}//"]
    reader = rest.PagedApiReader({"url": ",".join(urls)})
    found = [row for part in reader.partitions() for row in reader.read(part)]
    assert len(reader.partitions()) == 2 and {row[0] for row in found} == set(urls)
    assert [(row[1], row[4]) for row in found if row[0] == urls[0]] == [*pages.items()]
    assert rest.Client(urls[0], {}).get(204)[1].status == 404


def test_retries_transient_failures(monkeypatch):
    answers = iter([rest.Fetched(503, "busy", None), rest.Fetched(None, None, "timeout"), rest.Fetched(200, "[]", None)])
    client = rest.Client("http://api.invalid/breweries", {"retries": "2", "backoffSeconds": "0"})
    monkeypatch.setattr(client, "_once", lambda page: next(answers))
    attempt, got = client.get(1)
    assert (attempt, got.status) == (3, 200)


def test_gives_up_after_the_retries(monkeypatch):
    client = rest.Client("http://api.invalid/breweries", {"retries": "1", "backoffSeconds": "0"})
    monkeypatch.setattr(client, "_once", lambda page: rest.Fetched(500, "{}", None))
    attempt, got = client.get(1)
    assert (attempt, got.status) == (2, 500)


def test_http_requests_carry_a_timeout(monkeypatch):
    seen = {}

    def fake_get(url, timeout):
        seen.update(url=url, timeout=timeout)
        return rest.Fetched(200, "[]", None)

    monkeypatch.setattr(rest, "_http_get", fake_get)
    rest.Client("http://api.invalid/breweries", {"timeoutSeconds": "10", "perPage": "50"}).get(3)
    assert seen == {"url": "http://api.invalid/breweries?page=3&per_page=50", "timeout": 10.0}


def test_early_gap_is_still_the_cut_off(spark, scratch):
    # Pages 1-2 and 4-9 hold data, page 3 is an early end marker, page 10 ends the listing.
    answers = {p: (200, records(2, f"p{p}-")) for p in range(1, 10) if p != 3}
    answers.update({3: (200, "[]"), 10: (200, "[]")})
    url = serve(scratch, answers)
    found = rest.find_end(rest.Client(url, {}), 1000)
    assert found >= 3 and not rest.is_data(rest.Client(url, {}).get(found)[1])
    accepted = accepted_fetch(fetch_pages(spark, [url], retries="0")).collect()
    assert sorted(r.page for r in accepted) == [1, 2]


def test_a_failed_probe_does_not_end_the_listing(spark, scratch):
    answers = {p: (200, records(2, f"p{p}-")) for p in range(1, 21)} | {8: (503, "busy"), 21: (200, "[]")}
    url = serve(scratch, answers)
    assert rest.find_end(rest.Client(url, {"retries": "0"}), 1000) == 21
    pages = fetch_pages(spark, [url], retries="0")
    assert pages.count() == 21
    with pytest.raises(IncompleteListing):
        accepted_fetch(pages)


def test_a_listing_beyond_the_page_limit_raises(scratch):
    url = serve(scratch, {p: (200, records(1)) for p in range(1, 20)})
    with pytest.raises(RuntimeError, match="no end"):
        rest.find_end(rest.Client(url, {}), 4)
