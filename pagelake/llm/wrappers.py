"""Main text of web pages, by inferring each site's template from its pages.

A page is a sequence of parts: blocks of text that stand at one place in the
markup, where a group of parts that repeats counts once. The sequences of a host's
pages are aligned one after another. Parts that only some pages have become optional, and a
part whose text differs becomes a slot. What most pages share word for word is the template's own
text. This wrapper of the host is then aligned with each page, and what it does not explain is the page's text.

An article or main element is one part and always a slot: on a page that has one, only its text is read.
Menus, forms, adverts, comments and the like are left out by their element or class wherever they stand.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from hashlib import blake2b
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelake.llm.markup import Block, blocks
from pagelake.sources.lake import shared_root

#: Wrappers are sent to every task up to this many; beyond it, pages meet them by a shuffle join.
BROADCAST_WRAPPERS = 10_000
#: Text is the template's if more than half of a host's different pages have it, and at least this many.
LEAST_PAGES = 3
#: Parts of a group that repeats, at most; longer groups are read as they stand.
LONGEST_GROUP = 8
#: Groups that a host's partial wrappers are merged in first.
SPREAD = 32
MAIN = -1


@dataclass
class Part:
    """``place``, the blocks that belong to it, and a digest of their text."""

    place: int
    blocks: list[int] = field(default_factory=list)
    text: int = 0


def page_parts(page: list[Block]) -> list[Part]:
    """The page's parts in order; repeats of a group are folded onto its first occurrence."""
    parts: list[Part] = []
    for n, block in enumerate(page):
        place = MAIN if block.main else block.place
        if not parts or parts[-1].place != place:
            parts.append(Part(place))
        parts[-1].blocks.append(n)
        places = [part.place for part in parts[-2 * LONGEST_GROUP :]]
        for size in range(2, len(places) // 2 + 1):
            if places[-size:] == places[-2 * size : -size]:
                for first, again in zip(parts[-2 * size : -size], parts[-size:]):
                    first.blocks += again.blocks
                del parts[-size:]
                break
    for part in parts:
        if part.place != MAIN:
            text = "\n".join(page[n].text for n in part.blocks)
            part.text = int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=7).digest())
    return parts


@dataclass
class Wrapper:
    """Parts in order, each as [place, {text: pages that have it there}]."""

    pages: int = 0
    parts: list[list] = field(default_factory=list)

    def align(self, other: Wrapper) -> Wrapper:
        """Both in one: parts that match are joined, the others become optional."""
        places, others = [part[0] for part in self.parts], [part[0] for part in other.parts]
        if places == others:
            merged = [_joined(a, b) for a, b in zip(self.parts, other.parts)]
        else:
            merged, i, j = [], 0, 0
            for a, b, size in SequenceMatcher(None, places, others, autojunk=False).get_matching_blocks():
                merged += self.parts[i:a] + other.parts[j:b]
                merged += [_joined(x, y) for x, y in zip(self.parts[a : a + size], other.parts[b : b + size])]
                i, j = a + size, b + size
        return Wrapper(self.pages + other.pages, merged)

    def fixed(self) -> list[dict[str, int]]:
        """The template's own text: place and text of every part that most pages share."""
        least = least_pages(self.pages)
        return [{"place": place, "text": text} for place, texts in self.parts if place != MAIN for text, n in texts.items() if n >= least]


def least_pages(pages: int) -> int:
    """Pages that must have a text, out of a host's ``pages`` different ones, for it to be the template's."""
    return max(LEAST_PAGES, pages // 2 + 1)


def _joined(a: list, b: list) -> list:
    texts = dict(a[1])
    for text, n in b[1].items():
        texts[text] = texts.get(text, 0) + n
    return [a[0], texts]


def aligned(wrappers: Iterable[Wrapper]) -> Wrapper:
    whole = Wrapper()
    for wrapper in wrappers:
        whole = whole.align(wrapper)
    return whole


def _packed(wrapper: Wrapper) -> str:
    return json.dumps([wrapper.pages, [[place, list(texts.items())] for place, texts in wrapper.parts]])


def _unpacked(text: str) -> Wrapper:
    pages, parts = json.loads(text)
    return Wrapper(pages, [[place, dict(texts)] for place, texts in parts])


def shared_parts(seen: DataFrame) -> DataFrame:
    """The pages (host, parts) reduced to parts whose text enough pages of the host have, and how many ``pages`` are left alike.

    Only such text can be the template's, wherever it is aligned. So a wrapper grows with
    the length of pages and not with their number, and nothing has to be forgotten.
    """
    sizes = seen.groupBy("host").agg(F.count(F.lit(1)).alias("size"))
    texts = seen.select("host", F.explode(F.array_distinct("parts")).alias("part")).where(F.col("part.place") != MAIN)
    least = F.greatest(F.lit(LEAST_PAGES), F.floor(F.col("size") / 2) + 1)
    common = texts.groupBy("host", "part").agg(F.count(F.lit(1)).alias("n")).join(sizes, "host").where(F.col("n") >= least)
    common = common.groupBy("host").agg(F.collect_set("part").alias("common"))
    kept = F.filter("parts", lambda part: F.array_contains("common", part))
    return seen.join(common, "host").groupBy("host", kept.alias("parts")).agg(F.count(F.lit(1)).alias("pages"))


def site_wrappers(pages: DataFrame) -> DataFrame:
    """host and fixed, the template's own text, for each host of the pages (host, html) that has such text.

    Copies of a page count once. Every task aligns its own pages first, so that a host with very many pages is spread over all tasks.
    """

    @F.arrow_udf("array<struct<place: bigint, text: bigint>>")
    def sequence(html: pa.Array) -> pa.Array:
        read = (page_parts(blocks(page)) for page in html.to_pylist())
        kind = pa.list_(pa.struct([("place", pa.int64()), ("text", pa.int64())]))
        return pa.array([[{"place": p.place, "text": p.text} for p in parts] for parts in read], kind)

    @F.arrow_udf("string")
    def packed(parts: pa.Array, alike: pa.Array) -> pa.Array:
        rows = zip(parts.to_pylist(), alike.to_pylist())
        return pa.array([_packed(Wrapper(n, [[p["place"], {p["text"]: n}] for p in page])) for page, n in rows], pa.string())

    def align_own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch["host"].to_pylist(), batch["wrapper"].to_pylist()))
        for host, same in groupby(rows, lambda row: row[0]):
            whole = _packed(aligned(_unpacked(text) for _, text in same))
            yield pa.RecordBatch.from_pydict({"host": [host], "wrapper": [whole]})

    def align_all(rows: pd.DataFrame) -> pd.DataFrame:
        whole = aligned(map(_unpacked, sorted(rows["wrapper"])))
        return pd.DataFrame({"host": rows["host"][:1], "wrapper": [_packed(whole)]})

    @F.arrow_udf("array<struct<place: bigint, text: bigint>>")
    def fixed(wrappers: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("place", pa.int64()), ("text", pa.int64())]))
        return pa.array([_unpacked(text).fixed() for text in wrappers.to_pylist()], kind)

    form = "host string, wrapper string"
    seen = pages.select("host", sequence("html").alias("parts")).distinct().checkpoint()
    alike = shared_parts(seen).select("host", packed("parts", "pages").alias("wrapper")).sortWithinPartitions("host", "wrapper")
    partial = alike.mapInArrow(align_own, form)
    partial = partial.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(SPREAD)).alias("part")).applyInPandas(align_all, form)
    whole = partial.groupBy("host").applyInPandas(align_all, form)
    return whole.select("host", fixed("wrapper").alias("fixed")).where(F.size("fixed") > 0)


def page_text(html: str | None, fixed: list[dict[str, int]] | None) -> str:
    """The page's text without what its host's wrapper explains; a page that is nothing but template keeps its text."""
    page = blocks(html)
    parts = page_parts(page)
    own = [part for part in parts if part.place == MAIN]
    if not own and fixed:
        mine, template = [(p.place, p.text) for p in parts], [(f["place"], f["text"]) for f in fixed]
        explained = {a + k for a, _, size in SequenceMatcher(None, mine, template, autojunk=False).get_matching_blocks() for k in range(size)}
        own = [part for n, part in enumerate(parts) if n not in explained]
    return "\n".join(page[n].text for n in sorted(n for part in own or parts for n in part.blocks))


def extract(pages: DataFrame) -> DataFrame:
    """The pages with ``text``, their main text; empty for null or empty html.

    Pages need url and html. Pages without a host share their wrapper. All rows and other columns
    stay, repeated rows too; a column named ``text`` is replaced.
    """
    shared_root(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/?#:]+)", 1)), F.lit(""))
    wrappers = site_wrappers(pages.select(host.alias("host"), "html")).checkpoint()
    if wrappers.count() <= BROADCAST_WRAPPERS:
        wrappers = F.broadcast(wrappers)

    @F.arrow_udf("string")
    def text(html: pa.Array, fixed: pa.Array) -> pa.Array:
        return pa.array([page_text(*row) for row in zip(html.to_pylist(), fixed.to_pylist())], pa.string())

    # the input's columns travel in one struct, so that none can clash with the wrapper's
    packed = pages.select(host.alias("host"), F.struct(*[pages[f"`{name}`"] for name in pages.columns]).alias("page"))
    kept = [F.col(f"page.`{name}`") for name in pages.columns if name.lower() != "text"]
    return packed.join(wrappers, "host", "left").select(*kept, text("page.html", "fixed").alias("text"))
