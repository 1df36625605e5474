"""Small HTML readers that run inside Arrow-batched ``mapInPandas`` tasks.

Spark's ``xpath`` needs well-formed XML, which captured pages are not, so these two
readers use the standard library's tolerant ``html.parser``. They keep an explicit stack
of open elements: an end tag closes up to its matching open element, and a missing end tag
leaves the element open, so later content nests inside it as a browser would nest it.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd

# Elements that never have content, so they never go on the open-element stack.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)

_CHUNK = 1 << 14


class _Stop(Exception):
    pass


class _StackParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, object]] = []

    def handle_startendtag(self, tag, attrs):
        # A self-closing slash does not close an HTML element; only void elements are empty.
        self.handle_starttag(tag, attrs)

    def _push(self, tag, mark):
        if tag not in VOID_ELEMENTS:
            self.stack.append((tag, mark))

    def _pop_to(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                popped = self.stack[i:]
                del self.stack[i:]
                return popped
        return []


def _class_tokens(attrs) -> list[str]:
    for k, v in attrs:
        if k == "class" and v:
            return v.split()
    return []


def _class_text(attrs) -> str:
    for k, v in attrs:
        if k == "class" and v:
            return v
    return ""


class _LinkParser(_StackParser):
    def __init__(self, container_class: str, link_class: str):
        super().__init__()
        self.container_class = container_class
        self.link_class = link_class
        self.inside = 0
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        is_container = self.container_class in _class_tokens(attrs)
        if tag == "a" and self.inside > 0 and self.link_class in _class_text(attrs):
            href = dict(attrs).get("href")
            if href is not None:
                self.hrefs.append(href)
        if tag not in VOID_ELEMENTS:
            self._push(tag, is_container)
            if is_container:
                self.inside += 1

    def handle_endtag(self, tag):
        for _, was_container in self._pop_to(tag):
            if was_container:
                self.inside -= 1


def container_links(html: str, base_url: str, container_class: str, link_class: str) -> list[str]:
    """``href`` of anchors whose class contains ``link_class`` inside any element whose
    class list has ``container_class``, in document order, resolved against ``base_url``."""
    p = _LinkParser(container_class, link_class)
    p.feed(html)
    p.close()
    return [urljoin(base_url, h) for h in p.hrefs]


class _CountParser(_StackParser):
    def __init__(self, count_class: str):
        super().__init__()
        self.count_class = count_class
        self.found = False
        self.done = False
        self.strongs: list[str] = []
        self._strong_depth = 0
        self._text: list[str] = []

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        mark = None
        if not self.found and self.count_class in _class_tokens(attrs):
            self.found = True
            mark = "target"
            if tag in VOID_ELEMENTS:
                self.done = True
                raise _Stop
        elif self.found and tag == "strong":
            mark = "strong"
            self._strong_depth += 1
            if self._strong_depth == 1:
                self._text = []
        self._push(tag, mark)

    def handle_endtag(self, tag):
        if self.done:
            return
        for _, mark in self._pop_to(tag):
            if mark == "strong":
                self._strong_depth -= 1
                if self._strong_depth == 0:
                    self.strongs.append("".join(self._text))
            elif mark == "target":
                self.done = True
        if self.done:
            raise _Stop

    def handle_data(self, data):
        if self.found and not self.done and self._strong_depth > 0:
            self._text.append(data)


def listing_count(html: str, count_class: str):
    """Integer in the last ``strong`` inside the first element whose class list has
    ``count_class``; 0 when there is no such element or it holds no ``strong``. The parse
    stops as soon as that element closes."""
    p = _CountParser(count_class)
    try:
        for i in range(0, len(html), _CHUNK):
            p.feed(html[i:i + _CHUNK])
        p.close()
    except _Stop:
        pass
    if p.found and not p.done and p._strong_depth > 0:
        p.strongs.append("".join(p._text))
    if not p.strongs:
        return 0
    digits = re.sub(r"[^0-9]", "", p.strongs[-1])
    return int(digits) if digits else None


def links_batches(batches, container_class: str, link_class: str):
    """``mapInPandas`` body: ``(page_key, url, html)`` to ``(page_key, pos, url)``."""
    for pdf in batches:
        keys, poss, urls = [], [], []
        for page_key, base, html in zip(pdf["page_key"], pdf["url"], pdf["html"]):
            if html is None:
                continue
            for i, link in enumerate(container_links(html, base, container_class, link_class), 1):
                keys.append(page_key)
                poss.append(i)
                urls.append(link)
        yield pd.DataFrame({"page_key": pd.Series(keys, dtype="int64"),
                            "pos": pd.Series(poss, dtype="int32"),
                            "url": pd.Series(urls, dtype="object")})


def count_batches(batches, count_class: str):
    """``mapInPandas`` body: ``(page_key, body)`` to ``(page_key, n)``.

    A NULL body stands for a page known not to contain ``count_class``: its count is 0.
    """
    for pdf in batches:
        ns = [0 if b is None else listing_count(b, count_class) for b in pdf["body"]]
        yield pd.DataFrame({"page_key": pdf["page_key"].astype("int64"),
                            "n": pd.Series(ns, dtype="Int64")})
