"""Blocks of text in a web page, each with the place it stands at.

Pages are read once from front to back, so the time grows with their length only,
however broken their tags are, and elements may nest to any depth.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from typing import NamedTuple
from zlib import crc32

_START = re.compile(r"<(?:!--|[!?]|/?[a-zA-Z])")
#: A tag whose quotes are closed; each part stops at the next angle bracket.
_TAG = re.compile(r"<(/?)([a-zA-Z][\w:-]*+)((?:[^<>\"']|\"[^\"<>]*+\"|'[^'<>]*+')*+)>")
_NAME = re.compile(r"<(/?)([a-zA-Z][\w:-]*+)")
_QUOTED = re.compile(r"=\s*+([\"'])")
_LABEL = re.compile(r"\b(class|id|role)\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_RAW = {name: re.compile(rf"</{name}\b[^>]*+>?", re.I) for name in ("script", "style", "textarea", "title")}

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that an opening tag of the same kind closes.
_SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
#: Elements that are not part of a page's main text; a header is, inside an article.
ASIDE = frozenset("head nav footer aside form script style noscript button select option iframe svg dialog menu object template textarea title".split())
#: An element stands aside if its class, id or role has one of these words and otherwise only words of layout.
COMMENT_WORDS = frozenset("comment comments disqus feedback replies".split())
ASIDE_WORDS = COMMENT_WORDS | frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs cookie cookies footer menu nav navbar navigation "
    "newsletter notice notices popup promo promotion related share sharing sidebar social sponsor sponsored subscribe widget".split()
)
LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box buttons clearfix col container content entries form global group header icons inner items left links list "
    "main media outer page panel posts primary reader readers recent right row secondary section site slot stories thread top unit user wrap wrapper".split()
)


class Block(NamedTuple):
    """``place`` is a digest of the elements around the text; ``main`` tells whether an article or main element is among them."""

    place: int
    main: bool
    text: str


class Open(NamedTuple):
    name: str
    place: int
    aside: bool
    main: bool


@lru_cache(4096)
def stands_aside(label: str, words: frozenset[str] = ASIDE_WORDS) -> bool:
    found = {w for w in re.split(r"[^a-z]+", label.lower()) if len(w) > 1}
    return not found.isdisjoint(words) and found <= words | LAYOUT_WORDS


class _Next:
    """Where a character comes next; positions only move on, so all calls together read the text once."""

    def __init__(self, text: str) -> None:
        self.text, self.known = text, {}

    def __call__(self, character: str, at: int) -> int:
        if self.known.get(character, -1) < at:
            found = self.text.find(character, at)
            self.known[character] = len(self.text) if found < 0 else found
        return self.known[character]


def _tag_end(html: str, at: int, following: _Next) -> int:
    """Behind a tag's closing bracket. A quote that nothing closes properly does not hide the bracket; an unfinished tag ends with the page."""
    while True:
        end = following(">", at)
        quote = _QUOTED.search(html, at, end)
        if not quote:
            return end + 1
        close = following(quote[1], quote.end())
        if close >= len(html) or html[close + 1 : close + 2] not in ("", " ", "\n", "\t", "\r", "\f", "/", ">"):
            return end + 1
        at = close + 1


def _opened(name: str, attributes: str, around: Open) -> Open:
    labels = [(kind.lower(), a or b or c) for kind, a, b, c in _LABEL.findall(attributes)] if attributes else []
    main = name in ("article", "main") or ("role", "main") in labels
    aside = name in ASIDE or name == "header" and not around.main
    if name not in ("html", "body", "main"):
        aside = aside or any(stands_aside(label, COMMENT_WORDS if main else ASIDE_WORDS) for _, label in labels)
    kind = " ".join(re.sub(r"[^a-z]+", " ", label.lower()) for what, label in labels if what == "class")
    return Open(name, crc32(f"{name} {kind}".encode(), around.place), around.aside or aside, around.main or main)


def blocks(html: str | None) -> list[Block]:
    """The page's blocks of text in order, without those that stand aside; white space inside a block is one space."""
    html = html or ""
    path, counts = [Open("", 0, False, False)], {}
    found: list[Block] = []
    pieces: list[str] = []
    place = path[0]
    following = _Next(html)

    def end_block() -> None:
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            pieces.clear()
            if text:
                found.append(Block(place.place, place.main, text))

    def close(depth: int) -> None:
        for element in path[depth:]:
            counts[element.name] -= 1
        del path[depth:]

    at = 0
    while start := _START.search(html, at):
        if start.start() > at and not path[-1].aside:
            pieces.append(html[at : start.start()])
        at = start.start()
        if html.startswith("<!--", at):
            end = html.find("-->", at + 4)
            at = len(html) if end < 0 else end + 3
            continue
        if html[at + 1] in "!?":
            at = following(">", at) + 1
            continue
        tag = _TAG.match(html, at)
        if tag:
            closing, name, attributes, at = tag[1], tag[2].lower(), tag[3], tag.end()
        else:
            broken = _NAME.match(html, at) or _NAME.match("<x")
            at = _tag_end(html, broken.end(), following)
            closing, name, attributes = broken[1], broken[2].lower(), html[broken.end() : at - 1]
        if name == "br":
            pieces.append(" ")
            continue
        inline = name in INLINE
        if not inline:
            end_block()
        if closing:
            if counts.get(name):
                close(next(i for i in range(len(path) - 1, 0, -1) if path[i].name == name))
        elif name in _RAW:
            end = _RAW[name].search(html, at)
            at = end.end() if end else len(html)
        elif name not in VOID and not attributes.endswith("/"):
            if not inline:
                # a block cannot stand in a paragraph; inline elements left open end with it
                outer = len(path) - 1
                while outer and path[outer].name in INLINE:
                    outer -= 1
                if outer and (path[outer].name == "p" or path[outer].name == name and name in _SELF_CLOSING):
                    close(outer)
            path.append(_opened(name, attributes, path[-1]))
            counts[name] = counts.get(name, 0) + 1
        if not inline:
            place = path[-1]
    if at < len(html) and not path[-1].aside:
        pieces.append(html[at:])
    end_block()
    return found
