"""Record extraction from stored HTML pages, run inside Spark tasks.

Each function takes a DataFrame of pages and returns one row per extracted
record. Parsing happens in ``mapInPandas`` over Arrow batches of pages, so
the work is spread over all tasks and only the extracted fields leave
Python. Select and filter pages in Spark *before* calling these, so that
pushdown and pruning still reach the scan.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.html import Node, parse

ACRE_IN_M2_DIVISOR = 0.00024711  # acres are divided by this to give square metres
_NUMBER = re.compile(r"^[0-9]+(?:\.[0-9]+)?$")
_INTEGER = re.compile(r"^[0-9]+$")

LISTING_SCHEMA = ("page_id bigint, card_no int, unit_no int, price_text string, address string, "
                  "property_type string, beds int, baths int, area_m2 double, new_build boolean")


#: Pages that a Python worker holds at once.
PAGES_AT_ONCE = 500


def _map_pages(pages: DataFrame, run: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """``run`` over small batches of ``pages``: pages are long, and the records of a batch are held beside them."""
    pages.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(PAGES_AT_ONCE))
    return pages.mapInPandas(run, schema)


def _text(node):
    return node.text() if node is not None else None


def _count(value: str) -> int | None:
    """A whole number that fits the 32-bit columns; NULL beyond."""
    return int(value) if len(value) < 19 and int(value) < 1 << 31 else None


def _read_details(parts: list[str], with_area: bool) -> tuple:
    """Parse ``<value> <unit>`` details into (beds, baths, area_m2).

    Non-numeric values give NULL; each field keeps the first numeric value
    found, so a later unreadable detail never erases a good one.
    """
    beds = baths = area = None
    for part in parts:
        tokens = part.split()
        if len(tokens) < 2:
            continue
        value, unit = tokens[0], tokens[1]
        if unit == "Bed" and beds is None and _INTEGER.match(value):
            beds = _count(value)
        elif unit == "Bath" and baths is None and _INTEGER.match(value):
            baths = _count(value)
        elif with_area and area is None and unit == "m²" and _NUMBER.match(value):
            area = float(value)
        elif with_area and area is None and unit == "ac" and _NUMBER.match(value):
            area = float(value) / ACRE_IN_M2_DIVISOR
    return beds, baths, area


def card_records(card: Node) -> list[tuple]:
    """Rows of one card from the unit number on: one of an ordinary card, or one per priced development unit."""
    address = card.find("p", "card-address")
    if address is not None:
        details = _read_details([d.text() for d in card.find_all("p", "card-detail")], True)
        return [(0, _text(card.find("span", "card-price")), address.text(), _text(card.find("p", "card-type")), *details, False)]
    dev, rows = card.find("p", "dev-address"), []
    for unit in card.find_all("div", "unit") if dev is not None else []:
        price = unit.find("p", "unit-price")
        if price is None:
            continue
        info = _text(unit.find("div", "unit-info"))
        parts = [p.strip() for p in info.split(" · ")] if info else []
        beds, baths, _ = _read_details(parts[:-1], False)
        rows.append((len(rows) + 1, price.text(), dev.text(), parts[-1] if parts else None, beds, baths, None, True))
    return rows


def listing_records(page_id: int, html: str) -> list[tuple]:
    """Rows of one result page, with the places of their cards."""
    cards = parse(html).find_all("li", "result-card")
    return [(page_id, card_no, *row) for card_no, card in enumerate(cards, start=1) for row in card_records(card)]


def card_prices(html: str) -> list[tuple]:
    """(card id, unit number, price text) of a result page. An id counts at its first place; cards without one are left out."""
    cards = {}
    for card in parse(html).find_all("li", "result-card"):
        if card_id := (card.get("data-id") or "").strip():
            cards.setdefault(card_id, card)
    return [(card_id, *row[:2]) for card_id, card in cards.items() for row in card_records(card)]


def extract_card_prices(pages: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, card_id, unit_no, price_text) from result pages with columns (keys, html)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(at, *row) for at, html in enumerate(batch["html"]) if html is not None for row in card_prices(html)]
            found = pd.DataFrame(rows, columns=["at", "card_id", "unit_no", "price_text"])
            yield pd.concat([batch[keys].iloc[found.pop("at").astype(int)].reset_index(drop=True), found], axis=1)

    return _map_pages(pages.select(*keys, "html"), run, f"{_passthrough(pages, keys)}, card_id string, unit_no int, price_text string")


def extract_listings(pages: DataFrame) -> DataFrame:
    """Property rows from result pages with columns (page_id, html)."""
    cols = [c.split()[0] for c in LISTING_SCHEMA.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for pid, html in zip(batch["page_id"], batch["html"]):
                if html is not None:
                    rows.extend(listing_records(int(pid), html))
            out = pd.DataFrame(rows, columns=cols)
            for c in ("beds", "baths"):
                out[c] = out[c].astype("Int32")
            out["area_m2"] = out["area_m2"].astype("float64")
            yield out

    return _map_pages(pages.select("page_id", "html"), run, LISTING_SCHEMA)


def tag_list(html: str, n: int = 5) -> list[str]:
    """Texts of the first ``n`` ``a.tag`` links of a tag page, in document order."""
    return [a.text() for a in parse(html).find_all("a", "tag")[:n]]


def _passthrough(pages: DataFrame, keys: list[str]) -> str:
    types = dict(pages.dtypes)
    return ", ".join(f"{k} {types[k]}" for k in keys)


def extract_tags(pages: DataFrame, key: str | list[str] = "artist_id", n: int = 5) -> DataFrame:
    """(keys, tag1..tagN) from tag pages with columns (keys, html); missing tags are NULL.

    ``key`` names one or more columns carried through unchanged.
    """
    keys = [key] if isinstance(key, str) else list(key)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = batch[keys].copy()
            out["tags"] = [tag_list(h, n) if h is not None else [] for h in batch["html"]]
            yield out

    arr = _map_pages(pages.select(*keys, "html"), run, f"{_passthrough(pages, keys)}, tags array<string>")
    return arr.select(*keys, *[F.try_element_at("tags", F.lit(i)).alias(f"tag{i}") for i in range(1, n + 1)])


def profile_fields(html: str, similar: int = 3) -> tuple:
    """First ``dd.meta-when`` text and the first similar name in each of the first sections."""
    root = parse(html)
    when = root.find("dd", "meta-when")
    sections = root.find_all("section", "similar")
    sims = []
    for i in range(similar):
        link = sections[i].find("a", "similar-name") if i < len(sections) else None
        sims.append(_text(link))
    return (_text(when), *sims)


def extract_profiles(pages: DataFrame, key: str | list[str] = "artist_id", similar: int = 3) -> DataFrame:
    """(keys, years_active, sim1..simN) from profile pages with columns (keys, html)."""
    keys = [key] if isinstance(key, str) else list(key)
    names = ["years_active"] + [f"sim{i}" for i in range(1, similar + 1)]
    schema = f"{_passthrough(pages, keys)}, " + ", ".join(f"{c} string" for c in names)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [profile_fields(h, similar) if h is not None else (None,) * (similar + 1)
                    for h in batch["html"]]
            out = pd.DataFrame(rows, columns=names, index=batch.index)
            yield pd.concat([batch[keys], out], axis=1)

    return _map_pages(pages.select(*keys, "html"), run, schema)
