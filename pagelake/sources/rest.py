"""A Spark data source that fetches a paginated JSON listing in parallel.

``spark.read.format("paged_api").option("url", ...).load()`` gives one row
per requested page: ``listing, page, attempt, http_status, body, error``.
Pages are split into ranges, one input partition each, so the fetching runs
on the executors, many requests at a time, instead of one request at a time
on a single machine. Each request has a real client timeout and is retried
on timeouts, connection errors, 429 and 5xx answers.

The number of pages is either given (``pages``) or found on the driver before
the fetch: page numbers double until one is not a data page (an end marker
``[]``, ``{}`` or ``null``, or an error), then a bisection narrows the range,
at most ``maxPages``. That page is fetched too, so the cut-off step can tell
an end from an error; any earlier non-data page is found by the cut-off,
because every page up to the bound is fetched.

``url`` may list several listings separated by commas; a ``file://`` URL
reads a folder of stored responses instead of making HTTP requests, which is how
the source is tested. A response is a file (``page=<n>/status=<code>/<file>``), or
a line ``{"page": ..., "status": ..., "body": ...}`` of a JSON file that holds ``PAGES_PER_FOLDER``
pages (``pages=<n // PAGES_PER_FOLDER>/<file>``), for listings with many pages.

This module imports nothing from the rest of the package, so executors can
load it on its own.
"""

from __future__ import annotations

import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator
from itertools import count

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "listing string, page int, attempt int, http_status int, body string, error string"

# Statuses worth asking again for: throttling and server errors.
RETRY_STATUSES = frozenset({429, 500, 502, 503, 504})

#: Pages that stored responses keep together in one folder.
PAGES_PER_FOLDER = 100
#: Input partitions of a fetch of many listings; beyond it, listings share partitions.
LISTING_PARTITIONS = 500


class Fetched:
    __slots__ = ("status", "body", "error")

    def __init__(self, status: int | None, body: str | None, error: str | None):
        self.status, self.body, self.error = status, body, error


def _http_get(url: str, timeout: float) -> Fetched:
    request = urllib.request.Request(url, headers={"Accept": "application/json"})
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return Fetched(response.status, response.read().decode("utf-8", errors="replace"), None)
    except urllib.error.HTTPError as e:
        return Fetched(e.code, e.read().decode("utf-8", errors="replace"), None)
    except (urllib.error.URLError, TimeoutError, OSError) as e:
        return Fetched(None, None, f"{type(e).__name__}: {e}")


def _stored_together(folder: str) -> dict[int, Fetched]:
    """The responses of a folder of JSON lines, by page."""
    found = {}
    for name in sorted(os.listdir(folder)) if os.path.isdir(folder) else []:
        if not name.startswith((".", "_")):
            with open(os.path.join(folder, name), encoding="utf-8", newline="\n") as lines:
                for answer in map(json.loads, lines):
                    found[answer["page"]] = Fetched(answer["status"], answer["body"], None)
    return found


def _file_get(folder: str, page: int) -> Fetched:
    """A stored response: ``<folder>/page=<n>/status=<code>/<one file>``; an absent page is a 404."""
    page_dir = os.path.join(folder, f"page={page}")
    if not os.path.isdir(page_dir):
        return Fetched(404, '{"message":"not found"}', None)
    for status_dir in sorted(os.listdir(page_dir)):
        if not status_dir.startswith("status="):
            continue
        status = int(status_dir.split("=", 1)[1])
        files = [f for f in sorted(os.listdir(os.path.join(page_dir, status_dir))) if not f.startswith((".", "_"))]
        if files:
            with open(os.path.join(page_dir, status_dir, files[0]), encoding="utf-8") as fh:
                text = fh.read()
            return Fetched(status, text[:-1] if text.endswith("\n") else text, None)
    return Fetched(None, None, "empty stored response")


class Client:
    """Fetches pages of one listing with timeout and retries."""

    def __init__(self, url: str, options: dict[str, str]):
        self.url = url
        self.page_param = options.get("pageParam", "page")
        self.size_param = options.get("perPageParam", "per_page")
        self.per_page = int(options.get("perPage", "50"))
        self.timeout = float(options.get("timeoutSeconds", "10"))
        self.retries = int(options.get("retries", "2"))
        self.backoff = float(options.get("backoffSeconds", "0.5"))
        self.together: tuple[int | None, dict[int, Fetched]] = (None, {})

    def _stored(self, folder: str, page: int) -> Fetched:
        part = page // PAGES_PER_FOLDER
        if self.together[0] != part:
            self.together = (part, _stored_together(os.path.join(folder, f"pages={part}")))
        return self.together[1].get(page) or _file_get(folder, page)

    def _once(self, page: int) -> Fetched:
        if self.url.startswith("file://"):
            return self._stored(urllib.parse.urlparse(self.url).path, page)
        sep = "&" if "?" in self.url else "?"
        query = urllib.parse.urlencode({self.page_param: page, self.size_param: self.per_page})
        return _http_get(f"{self.url}{sep}{query}", self.timeout)

    def get(self, page: int) -> tuple[int, Fetched]:
        attempt = 0
        while True:
            attempt += 1
            got = self._once(page)
            retry = got.status is None or got.status in RETRY_STATUSES
            if not retry or attempt > self.retries:
                return attempt, got
            time.sleep(self.backoff * attempt)


def is_data(got: Fetched) -> bool:
    """Whether a response is a data page: 2xx with a non-empty JSON array."""
    if got.status is None or not 200 <= got.status <= 299 or got.body is None:
        return False
    try:
        value = json.loads(got.body)
    except ValueError:
        return False
    return isinstance(value, list) and len(value) > 0


def may_go_on(got: Fetched) -> bool:
    """Whether the listing may have more pages: the page is data, or failed in a way that says nothing about its end."""
    return is_data(got) or got.status is None or got.status in RETRY_STATUSES


def find_end(client: Client, max_pages: int) -> int:
    """A page that ends the listing, with none known to end it before.

    Doubling, then bisection: about 2 * log2(pages) requests. A page that fails
    even after its retries counts as part of the listing, so it is fetched again
    and shows up as failed rather than cutting the listing short. Raises if no
    end is found up to ``max_pages``.
    """
    low, high = 0, 1
    while may_go_on(client.get(high)[1]):
        low, high = high, high * 2
        if low >= max_pages:
            raise RuntimeError(f"{client.url}: no end of the listing up to page {low}; raise maxPages or give pages")
    while high - low > 1:
        mid = (low + high) // 2
        if may_go_on(client.get(mid)[1]):
            low = mid
        else:
            high = mid
    return high


class PageRange(InputPartition):
    """Pages ``first`` to ``last`` of a listing."""

    def __init__(self, listing: str, first: int, last: int):
        self.listing, self.first, self.last = listing, first, last


class Listings(InputPartition):
    """Several listings, each read up to its first page that is not data."""

    def __init__(self, urls: list[str]):
        self.urls = urls


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.options = dict(options)
        self.urls = [u.strip() for u in self.options["url"].split(",") if u.strip()]
        self.pages = int(self.options["pages"]) if "pages" in self.options else None
        self.max_pages = int(self.options.get("maxPages", "100000"))
        self.pages_per_partition = int(self.options.get("pagesPerPartition", "8"))

    def partitions(self) -> list[InputPartition]:
        parts = []
        if self.pages is None and len(self.urls) > 1:
            # each listing is walked on an executor until it ends; the driver asks for nothing
            shares = min(len(self.urls), LISTING_PARTITIONS)
            return [Listings(self.urls[n::shares]) for n in range(shares)]
        for url in self.urls:
            last = self.pages if self.pages is not None else find_end(Client(url, self.options), self.max_pages)
            for first in range(1, last + 1, self.pages_per_partition):
                parts.append(PageRange(url, first, min(last, first + self.pages_per_partition - 1)))
        return parts

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        whole = isinstance(partition, Listings)
        for url in partition.urls if whole else [partition.listing]:
            client = Client(url, self.options)
            for page in count(1) if whole else range(partition.first, partition.last + 1):
                attempt, got = client.get(page)
                yield (url, page, attempt, got.status, got.body, got.error)
                if whole and not is_data(got):
                    break


class PagedApiDataSource(DataSource):
    """``format("paged_api")``: pages of one or more paginated JSON listings."""

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedApiReader(self.options)


def register(spark) -> None:
    """Makes ``format("paged_api")`` available in ``spark`` (workers load this module by value)."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(PagedApiDataSource)
