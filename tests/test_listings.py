from pyspark.sql import functions as F

from strata.functions.html import parse
from strata.operators.extract import card_prices, listing_records
from strata.plans import listings
from tests.conftest import odd_dir, sf_dir

# Made-up result page for the test: an unclosed <p>, markup inside a script,
# entities, a development card with an unpriced unit, and odd details.
PAGE = (
    '<html><head><script>var t="</p><li class=\\"result-card\\">";</script></head><body><ul>'
    '<li class="result-card"><div class="card-head"><span class="card-price"> €250,000 </span>'
    '<p class="card-address">1 Main St, Co. Fennor<div class="card-info">'
    '<p class="card-detail">3 Bed<p class="card-detail">2 Bath</p><p class="card-detail">1.5 ac</p>'
    '<p class="card-detail">N/A m²</p><p class="card-type">Site</p></div></div></li>'
    '<li class="result-card"><p class="dev-address">Quay &amp; Dock, Ardmore 4</p><div class="dev-units">'
    '<div class="unit"><div class="unit-info">4 Bed · Detached</div></div>'
    '<div class="unit"><p class="unit-price">£86,000 (€100,000)</p><div class="unit-info">2 Bed · 1 Bath · Semi-D</div></div>'
    '</div></li>'
    '<li class="result-card"><p>no address here</p></li>'
    '</ul></body></html>')


def test_parser_closes_unclosed_p_and_skips_script():
    root = parse(PAGE)
    cards = root.find_all("li", "result-card")
    assert len(cards) == 3
    assert cards[0].find("p", "card-address").text() == "1 Main St, Co. Fennor"
    assert [d.text() for d in cards[0].find_all("p", "card-detail")] == ["3 Bed", "2 Bath", "1.5 ac", "N/A m²"]


def test_listing_records():
    rows = listing_records(7, PAGE)
    assert rows[0] == (7, 1, 0, "€250,000", "1 Main St, Co. Fennor", "Site", 3, 2, 1.5 / 0.00024711, False)
    assert rows[1] == (7, 2, 1, "£86,000 (€100,000)", "Quay & Dock, Ardmore 4", "Semi-D", 2, 1, None, True)
    assert len(rows) == 2


def test_clean_rules(spark):
    rows = [(1, 1, 0, 0, "£86,000 (€100,000)", "1 Main St, Co. Fennor", "Site", 3, 2, 10.0, False),
            (1, 2, 0, 0, "AMV: Price on Application", "Quay, Ardmore 4", "House", 3, 2, None, False),
            (1, 3, 0, 0, "€TBC or €5,000", "Nowhere", "House", None, None, None, True),
            (1, 4, 0, 0, None, None, None, None, None, None, True)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(
        listings.LISTING_COLUMNS, ["bigint", "int", "int", "int", "string", "string", "string", "int",
                                   "int", "double", "boolean"])))
    counties = spark.createDataFrame([("Fennor", "East"), ("Ardmore", "North")], "county string, province string")
    got = {r.card_no: r for r in listings.clean(df, counties).collect()}
    assert (got[1].price_amount, got[1].price_status, got[1].county, got[1].province) == (100000, "ok", "Fennor", "East")
    assert (got[1].beds, got[1].baths) == (0, 0)
    assert (got[2].price_amount, got[2].price_status, got[2].county, got[2].province) == (None, "on_application", "Ardmore 4", "North")
    assert (got[3].price_amount, got[3].price_status, got[3].county) == (5000, "ok", None)
    assert (got[4].price_status, got[4].county, got[4].province) == ("unparsed", None, None)


def test_latest_fetch_wins(spark):
    pages = spark.createDataFrame(
        [(1, "https://x/all?from=0&pageSize=20", "2026-01-01 00:00:00"),
         (2, "https://x/all?from=0&pageSize=20", "2026-01-02 00:00:00"),
         (3, "https://x/all?from=20&pageSize=20", "2026-01-01 00:00:00"),
         (4, "https://x/all?from=20&pageSize=20", "2026-01-01 00:00:00")],
        "page_id bigint, url string, fetched_at string").withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    got = sorted(tuple(r) for r in listings.latest_fetches(pages).collect())
    assert got == [(2, 0), (4, 1)]


def test_queries_run_on_odd_and_sf(spark):
    for base in (odd_dir(), sf_dir("0.01")):
        cleaned = listings.cleaned_listings(spark, base)
        n = cleaned.count()
        prof = {r.column_name: r.non_null for r in listings.listing_null_profile(spark, base).collect()}
        assert prof["page_id"] == n
        keys = cleaned.groupBy("page_id", "card_no", "unit_no").count().where("count > 1").count()
        assert keys == 0


def test_crawl_resume(spark):
    base = sf_dir("0.1")
    missing = listings.listing_crawl_resume(spark, base)
    pages = spark.read.parquet(f"{base}/listing_pages.parquet")
    ok_urls = {r.url for r in pages.where("html is not null").select("url").collect()}
    for r in missing.collect():
        assert r.url not in ok_urls
        assert r.url.endswith(f"from={r.page_no * 20}&pageSize=20")


def test_price_per_m2_matches_brute_force(spark):
    import statistics
    base = sf_dir("0.1")
    rows = listings.cleaned_listings(spark, base).collect()
    groups = {}
    for r in rows:
        if r.price_amount is not None and r.county is not None and r.area_m2 is not None and r.area_m2 > 0:
            groups.setdefault((r.county, r.property_type), []).append(r.price_amount / r.area_m2)
    got = {(r.county, r.property_type): (r.listings, r.median_price_per_m2)
           for r in listings.listing_price_per_m2(spark, base).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        assert got[k][0] == len(vals) and abs(got[k][1] - statistics.median(vals)) < 1e-6


def test_listing_profiles_match_brute_force(spark):
    import statistics
    base = sf_dir("0.1")
    rows = [r.asDict() for r in listings.cleaned_listings(spark, base).collect()]
    types = {}
    for r in rows:
        if r["property_type"] is not None:
            types[r["property_type"]] = types.get(r["property_type"], 0) + 1
    assert {r.property_type: r.listings for r in listings.listing_type_counts(spark, base).collect()} == types
    distinct = {c: len({r[c] for r in rows if r[c] is not None}) for c in listings.CLEAN_COLUMNS}
    assert {r.column_name: r.distinct_values for r in listings.listing_distinct_counts(spark, base).collect()} == distinct
    prov = {}
    for r in rows:
        g = prov.setdefault((r["province"], r["new_build"]), [0, []])
        g[0] += 1
        if r["price_amount"] is not None:
            g[1].append(r["price_amount"])
    got = {(r.province, r.new_build): r for r in listings.listing_province_prices(spark, base).collect()}
    assert set(got) == set(prov)
    for k, (n, prices) in prov.items():
        assert got[k].listings == n and got[k].priced == len(prices)
        assert (got[k].mean_price is None and not prices) or abs(got[k].mean_price - statistics.mean(prices)) < 1e-6
    desc = {r.measure: r for r in listings.listing_describe(spark, base).collect()}
    for m in listings.MEASURES:
        vals = sorted(float(r[m]) for r in rows if r[m] is not None)
        assert desc[m]["count"] == len(vals)
        assert abs(desc[m].q50 - statistics.median(vals)) < 1e-6
        assert abs(desc[m].std - statistics.stdev(vals)) < 1e-6
    means = {(r.measure, r.property_type): r.mean_value for r in listings.listing_means_by_type(spark, base).collect()}
    for (m, t), v in means.items():
        vals = [r[m] for r in rows if r["property_type"] == t and r[m] is not None]
        assert (v is None and not vals) or abs(v - statistics.mean(vals)) < 1e-6


def _price_changes_brute_force(pages: list[tuple]) -> set[tuple]:
    """(url, card_no, unit_no, earlier_text, latest_text) by plain Python over (page_id, url, fetched_at, html)."""
    import re
    fetch_count = {}
    for _, url, _, _ in pages:
        fetch_count[url] = fetch_count.get(url, 0) + 1
    by_url = {}
    for pid, url, at, html in pages:
        if fetch_count[url] > 1 and html is not None:
            recs = {(r[1], r[2]): r for r in listing_records(pid, html)}
            if recs:
                by_url.setdefault(url, []).append((at, pid, recs))

    def amount(text):
        m = re.search(r"€([0-9][0-9,]*)", text) if text is not None else None
        return int(m.group(1).replace(",", "")) if m else None

    out = set()
    for url, fetched in by_url.items():
        if len(fetched) < 2:
            continue
        fetched.sort(key=lambda f: (f[0], f[1]), reverse=True)
        latest, earlier = fetched[0][2], fetched[1][2]
        for key in latest.keys() & earlier.keys():
            a, b = earlier[key][3], latest[key][3]
            if amount(a) != amount(b) or (amount(a) is None and a != b):
                out.add((url, key[0], key[1], a, b))
    return out


def test_repeat_fetch_changes_match_brute_force(spark):
    for base in (sf_dir("0.1"), odd_dir()):
        raw = spark.read.parquet(f"{base}/listing_pages.parquet").select("page_id", "url", "fetched_at", "html")
        expected = _price_changes_brute_force([tuple(r) for r in raw.collect()])
        got = listings.listing_repeat_fetch_changes(spark, base).collect()
        assert {(r.url, r.card_no, r.unit_no, r.earlier_price_text, r.latest_price_text) for r in got} == expected
        assert len(got) == len(expected)


def _card(price: str, address: str) -> str:
    return (f'<li class="result-card"><span class="card-price">{price}</span>'
            f'<p class="card-address">{address}</p><p class="card-type">House</p></li>')


def test_repeat_fetch_changes_rules(spark, scratch):
    import os
    from datetime import datetime
    # Made-up pages for the test: url a is fetched three times (the oldest is
    # not compared) and its newest fetch failed; url b is fetched once.
    page = lambda *cards: "<ul>" + "".join(cards) + "</ul>"
    a, b = "https://x/all?from=20&pageSize=20", "https://x/all?from=0&pageSize=20"
    rows = [
        (1, a, datetime(2026, 1, 1), page(_card("€1", "Old"), _card("€1", "Old"))),
        (2, a, datetime(2026, 1, 2), page(_card("€100,000", "One St"), _card("Price on Application", "Two St"),
                                          _card("€5", "Three St"))),
        (3, a, datetime(2026, 1, 3), page(_card("€120,000", "One St"), _card("AMV: Price on Application", "Two St"))),
        (4, a, datetime(2026, 1, 4), None),
        (5, b, datetime(2026, 1, 1), page(_card("€9", "Only"))),
    ]
    base = os.path.join(scratch, "repeat-fetch")
    spark.createDataFrame(rows, "page_id bigint, url string, fetched_at timestamp_ntz, html string") \
        .write.mode("overwrite").parquet(os.path.join(base, "listing_pages.parquet"))
    got = sorted(tuple(r) for r in listings.listing_repeat_fetch_changes(spark, base)
                 .select("url", "page_no", "card_no", "unit_no", "earlier_price_amount", "latest_price_amount",
                         "price_change", "latest_price_text").collect())
    assert got == [(a, 1, 1, 0, 100000, 120000, 20000, "€120,000"),
                   (a, 1, 2, 0, None, None, None, "AMV: Price on Application")]


def test_card_prices_follow_the_card_id():
    # Made-up pages: the same cards in another order, one id twice, and one card without an id.
    card = '<li class="result-card" data-id="{}"><span class="card-price">{}</span><p class="card-address">x</p></li>'
    page = lambda *cards: "<ul>" + "".join(card.format(*c) for c in cards) + "</ul>"
    first = card_prices(page((" 7 ", "€1,000"), ("8", "POA"), ("7", "€5"), (" ", "€9")))
    assert first == [("7", 0, "€1,000"), ("8", 0, "POA")]
    assert sorted(card_prices(page(("8", "POA"), ("7", "€1,000")))) == first
    assert card_prices(PAGE.replace('<li class="result-card"><p class="dev', '<li data-id="d" class="result-card"><p class="dev')) == [("d", 1, "£86,000 (€100,000)")]


def test_card_history_has_every_fetch(spark):
    found = listings.listing_card_price_history(spark, sf_dir("0.01")).collect()
    assert found and len({(r.card_id, r.page_id, r.unit_no) for r in found}) == len(found)
    assert max(len({r.page_id for r in found if r.card_id == c}) for c in {r.card_id for r in found}) > 1


def test_pages_reach_python_in_small_batches(spark):
    from strata.operators import extract

    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")
    try:
        count = lambda batches: (b.iloc[:1].assign(id=len(b)) for b in batches)
        sizes = [r.id for r in extract._map_pages(spark.range(0, 1700, 1, 1), count, "id bigint").collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sum(sizes) == 1700 and max(sizes) <= extract.PAGES_AT_ONCE
