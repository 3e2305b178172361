"""Per-page parsing helpers run inside Arrow-batched pandas UDFs.

Each helper takes one saved page (its embedded JSON, its visible text or its
HTML) and returns plain Python records.  Spark partitions the pages, runs
the helpers in parallel and does all grouping, merging and reshaping.

Text and HTML pages show a driver as a name, often a start time, and one cell
per price.  Both are read as a stream of cells, and prices belong to the name
they follow; page furniture is never followed by prices, so it needs no list.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from html.parser import HTMLParser

DAY = re.compile(r"(Mon|Tue|Wed|Thu|Fri|Sat|Sun)\s")
#: Price cells on pages of any market, and the stricter ones of winner pages.
ANY_PRICE = re.compile(r"[+-]?\d{2,}$")
SIGNED_PRICE = re.compile(r"[+-]\d{3,}$")
NUMBER = re.compile(r"[+-]?\d+$")
NAME_KEYS = ("full_name", "name", "display_name")
PRICE_KEYS = ("odds", "books", "lines")
MAX_DEPTH = 15
#: Elements that have no end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


def price_text(value) -> str:
    """A price as text; null, false, 0, '0' and 'N/A' (any case) are blank."""
    text = "" if value is None or value is False else str(value)
    return "" if text.upper() in ("0", "0.0", "-0.0", "N/A") else text


def quoted_prices(offer: dict) -> list[tuple[str, str]] | None:
    """The (book, price) pairs of one competitor's offer, null when it lists none."""
    by_book = next((offer[key] for key in PRICE_KEYS if offer.get(key)), None)
    if not isinstance(by_book, dict):
        return None
    nested = lambda quote: quote.get("odds", quote.get("line")) if isinstance(quote, dict) else quote
    return [(book, price_text(nested(quote))) for book, quote in by_book.items()]


def json_records(script: str | None) -> list[tuple[str, list[tuple[str, str]] | None]]:
    """Driver records of a page-state JSON document: (name, [(book, price)] or None).

    A record is an object with a name and a price key, at most ``MAX_DEPTH``
    levels deep; what lies inside a record is not searched.  Records come in
    document order.  A missing or broken document has none.
    """
    try:
        waiting = [(json.loads(script or ""), 0)]
    except ValueError:
        return []
    records = []
    while waiting:
        value, depth = waiting.pop()
        inner = value
        if isinstance(value, dict):
            name = next((value[key] for key in NAME_KEYS if isinstance(value.get(key), str) and value[key]), None)
            if name and not value.keys().isdisjoint(PRICE_KEYS):
                records.append((name, quoted_prices(value)))
                continue
            inner = list(value.values())
        if isinstance(inner, list) and depth < MAX_DEPTH:
            waiting.extend((item, depth + 1) for item in reversed(inner))
    return records


def driver_records(cells: Iterable[tuple[str, bool]], price: re.Pattern, least: int) -> list[tuple[str, str, list[str]]]:
    """Driver records (name, scheduled, prices) of a page's cells in reading order.

    A cell is its text and whether it is a link.  Words begin a record, unless
    they only add to a linked name that has no prices yet; a day and prices
    belong to the record they follow, and N/A keeps its place as a blank price.
    Records with fewer than ``least`` prices are furniture or headings.
    """
    records: list[tuple[str, str, list[str]]] = []
    linked = False
    for text, link in cells:
        text = text.strip()
        name, day, prices = records[-1] if records else ("", "", None)
        if price.match(text) or text.upper() == "N/A":
            if prices is not None:
                prices.append(price_text(text))
        elif DAY.match(text):
            if prices == []:
                records[-1] = (name, text, prices)
        elif text and not NUMBER.match(text) and (link or prices != [] or not linked):
            records.append((text, "", []))
            linked = link
    return [record for record in records if len(record[2]) >= least]


def text_records(body: str | None, price: re.Pattern = ANY_PRICE, least: int = 2) -> list[tuple[str, str, list[str]]]:
    """Driver records of a page's visible text, one cell per line."""
    return driver_records(((line, False) for line in (body or "").split("\n")), price, least)


class _Rows(HTMLParser):
    """Reads driver records from the smallest elements that hold names and enough prices."""

    def __init__(self, price: re.Pattern, least: int):
        super().__init__(convert_charrefs=True)
        self.price, self.least = price, least
        self.records: list[tuple[str, str, list[str]]] = []
        self.open: list[tuple[str, list[tuple[str, bool]]]] = [("", [])]

    def handle_starttag(self, tag, attrs):
        if tag not in VOID:
            self.open.append((tag, []))

    def handle_endtag(self, tag):
        if any(tag == own for own, _ in self.open[1:]):
            while self._leave() != tag:
                pass

    def handle_data(self, data):
        if self.open[-1][0] not in ("script", "style") and data.strip():
            self.open[-1][1].append((data, False))

    def close(self):
        super().close()
        while len(self.open) > 1:
            self._leave()
        self.records += driver_records(self.open[0][1], self.price, self.least)

    def _leave(self) -> str:
        """Close the innermost element; cells that make no record yet count for the one around it."""
        tag, cells = self.open.pop()
        if tag == "a":
            cells = [("".join(text for text, _ in cells), True)]
        found = driver_records(cells, self.price, self.least) if len(cells) > self.least else []
        self.records += found
        if not found:
            self.open[-1][1].extend(cells)
        return tag


def html_records(html: str | None, price: re.Pattern = SIGNED_PRICE, least: int = 3) -> list[tuple[str, str, list[str]]]:
    """Driver records of a page's HTML: table rows, or names and prices side by side in one block."""
    rows = _Rows(price, least)
    rows.feed(html or "")
    rows.close()
    return rows.records
