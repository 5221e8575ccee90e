"""Property listings: stored result pages to cleaned listing rows, and their profiles.

Extraction parses each stored page inside Spark tasks. The latest fetch per
url is chosen from the light columns (page_id, url, fetched_at) only, and the
extracted records are then kept for the winning page ids, so the large html
column is read once by the scan and never shuffled.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.prices import first_word, price_amount, price_status, region_candidate
from strata.operators import profile
from strata.operators.extract import LISTING_SCHEMA, extract_card_prices, extract_listings
from strata.operators.profile import exact_ranks
from strata.session import cut_lineage, output_path, ship_package, tidy
from strata.sources import io
from strata.sources.io import exists
from strata.sources.tables import load

LISTING_COLUMNS = ["page_id", "card_no", "unit_no", "page_no", "price_text", "address", "property_type",
                   "beds", "baths", "area_m2", "new_build"]
CLEAN_COLUMNS = ["page_id", "card_no", "unit_no", "price_text", "price_amount", "price_status", "address",
                 "county", "province", "property_type", "beds", "baths", "area_m2", "new_build"]
MEASURES = ["price_amount", "beds", "baths", "area_m2"]
DEFAULT_BASE_URL = "https://homes.example/property-for-sale/all"


def url_param(url, name: str):
    return F.regexp_extract(url, rf"[?&]{name}=([0-9]+)", 1).try_cast("int")


def latest_fetches(pages: DataFrame) -> DataFrame:
    """(page_id, page_no) of the latest fetch of each url (ties: larger page_id)."""
    light = pages.select("page_id", "url", "fetched_at")
    best = light.groupBy("url").agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    page_no = F.try_divide(url_param(F.col("url"), "from"), url_param(F.col("url"), "pageSize"))
    return best.select("page_id", F.floor(page_no).cast("int").alias("page_no"))


def extracted_listings(spark: SparkSession, base: str) -> DataFrame:
    """One row per ordinary card or priced development unit of the latest page fetches."""
    ship_package(spark)
    pages = load(spark, base, "listing_pages", "page_id", "url", "fetched_at", "html")
    records = extract_listings(pages.where(F.col("html").isNotNull()).select("page_id", "html"))
    return records.join(latest_fetches(pages), "page_id").select(*LISTING_COLUMNS)


def clean(listings: DataFrame, counties: DataFrame) -> DataFrame:
    """Price amount and status, county and province, zero rooms for sites.

    The county table is a fixed-size dimension (one row per county), so it is
    broadcast to both lookups: by the candidate itself and by its first word.
    """
    cand = region_candidate(F.col("address"))
    amount = price_amount(F.col("price_text"))
    df = listings.select("*", cand.alias("_cand"), first_word(cand).alias("_first"),
                         amount.alias("price_amount"))
    exact = F.broadcast(counties.select(F.col("county").alias("_cand"), F.col("province").alias("_p1")))
    byword = F.broadcast(counties.select(F.col("county").alias("_first"), F.col("province").alias("_p2")))
    df = df.join(exact, "_cand", "left").join(byword, "_first", "left")
    known = F.col("_p1").isNotNull() | F.col("_p2").isNotNull()
    site = F.col("property_type") == "Site"
    return df.select(
        "page_id", "card_no", "unit_no", "price_text", "price_amount",
        price_status(F.col("price_text"), F.col("price_amount")).alias("price_status"),
        "address",
        F.when(known, F.col("_cand")).alias("county"),
        F.coalesce("_p1", "_p2").alias("province"),
        "property_type",
        F.when(site, F.lit(0)).otherwise(F.col("beds")).cast("int").alias("beds"),
        F.when(site, F.lit(0)).otherwise(F.col("baths")).cast("int").alias("baths"),
        "area_m2", "new_build")


def cleaned_listings(spark: SparkSession, base: str) -> DataFrame:
    return clean(extracted_listings(spark, base), load(spark, base, "counties"))


# ---------------------------------------------------------------- queries

def listing_extract(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Extraction job: write the extracted rows as a headed CSV folder and return them."""
    path = out_dir or output_path(spark, "listings", "extracted")
    io.write_delimited(extracted_listings(spark, base), path, sep=",", header=True)
    schema = LISTING_SCHEMA.replace("unit_no int,", "unit_no int, page_no int,")
    return (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .schema(schema).csv(path))


def listing_clean(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Cleaning job: write the cleaned listings table (Parquet), replacing it, and return it."""
    path = out_dir or output_path(spark, "listings", "cleaned")
    io.write_parquet(cleaned_listings(spark, base), path)
    return spark.read.parquet(path)


def page_manifest(spark: SparkSession, base_url: str, start: int, end: int, size: int = 20) -> DataFrame:
    """Expected result pages ``i`` in ``[start, end)``: (page_no, url) with ``from=i*size``.

    Generated by ``spark.range``, so a long crawl plan is split over tasks.
    """
    return spark.range(start, end).select(
        F.col("id").cast("int").alias("page_no"),
        F.format_string(f"{base_url}?from=%d&pageSize={size}", F.col("id") * size).alias("url"))


def listing_crawl_resume(spark: SparkSession, base: str, base_url: str = DEFAULT_BASE_URL,
                         size: int = 20, start: int | None = None, end: int | None = None) -> DataFrame:
    """Expected result pages with no successful fetch yet: (page_no, url).

    The default range runs from the smallest to one past the largest page
    number seen for ``base_url``. Only those two scalars reach the driver;
    the expected pages are generated in parallel by ``spark.range``.
    """
    pages = load(spark, base, "listing_pages", "url", "html")
    if start is None or end is None:
        mine = pages.where(F.col("url").startswith(base_url + "?"))
        nums = F.floor(F.try_divide(url_param(F.col("url"), "from"), url_param(F.col("url"), "pageSize")))
        row = mine.agg(F.min(nums).alias("lo"), F.max(nums).alias("hi")).first()
        if row is None or row.lo is None:
            return spark.createDataFrame([], "page_no int, url string")
        start = int(row.lo) if start is None else start
        end = int(row.hi) + 1 if end is None else end
    expected = page_manifest(spark, base_url, start, end, size)
    fetched = pages.where(F.col("html").isNotNull()).select("url")
    return expected.join(fetched, "url", "left_anti").select("page_no", "url")


def listing_null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Type and non-NULL count of every cleaned listing column."""
    return profile.null_profile(cleaned_listings(spark, base))


def listing_distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct non-NULL values per cleaned listing column."""
    return profile.distinct_counts(cleaned_listings(spark, base))


def listing_describe(spark: SparkSession, base: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of price, beds, baths and floor area."""
    return profile.describe(cleaned_listings(spark, base), MEASURES)


def listing_type_counts(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned listing rows per property type (NULL types omitted)."""
    return profile.value_counts(cleaned_listings(spark, base), ["property_type"], "listings")


def listing_means_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Mean of each measure per property type, long form."""
    typed = cleaned_listings(spark, base).where(F.col("property_type").isNotNull())
    return profile.group_means_long(typed, "property_type", MEASURES)


def listing_province_prices(spark: SparkSession, base: str) -> DataFrame:
    """Listings, priced listings and mean price per province and new-build flag."""
    return (cleaned_listings(spark, base).groupBy("province", "new_build")
            .agg(F.count("*").alias("listings"), F.count("price_amount").alias("priced"),
                 F.avg("price_amount").alias("mean_price")))


def listing_price_per_m2(spark: SparkSession, base: str) -> DataFrame:
    """Median asking price per square metre by county and property type.

    Over cleaned listings with a price, a known county and a positive floor
    area. The medians are exact.
    """
    rows = cleaned_listings(spark, base).where(
        F.col("price_amount").isNotNull() & F.col("county").isNotNull() & (F.col("area_m2") > 0))
    rows = cut_lineage(rows.select("county", "property_type", (F.col("price_amount") / F.col("area_m2")).alias("value")), "prices-per-m2")
    counts = rows.groupBy("county", "property_type").agg(F.count("*").alias("listings")).alias("n")
    medians = exact_ranks(rows, ["county", "property_type"], [0.5]).alias("m")
    same = [F.col(f"n.{c}").eqNullSafe(F.col(f"m.{c}")) for c in ("county", "property_type")]
    return counts.join(medians, same).select("n.*", F.col("quantiles")[0].alias("median_price_per_m2"))


def listing_repeat_fetch_changes(spark: SparkSession, base: str) -> DataFrame:
    """Cards whose price changed between the two latest fetches of a url fetched more than once.

    A fetch counts when its page yielded listing rows; the latest such fetch
    of each url is compared with the one before it. Cards are matched by their
    place on the page (card and unit number); both addresses are returned so
    that a reader can see whether the place still holds the same property. A
    card changed when its euro amount differs (NULL-safe), or, when neither
    fetch has an amount, when its price text differs.

    Pages are parsed once, where they are scanned, so page bodies are never
    shuffled. The extracted rows of repeated urls are ranked by fetch within
    their url (the rank filter becomes a per-task group limit before the
    shuffle, so a url fetched very often sends only its two latest fetches),
    and the two fetches of a card are paired by one aggregation on the same
    url partitioning instead of a self-join that would parse the pages again.
    """
    ship_package(spark)
    pages = load(spark, base, "listing_pages", "page_id", "url", "fetched_at", "html")
    light = pages.select("page_id", "url", "fetched_at")
    repeated = light.groupBy("url").agg(F.count("*").alias("_n")).where(F.col("_n") > 1)
    fetches = light.join(repeated.select("url"), "url", "left_semi")
    records = (extract_listings(pages.where(F.col("html").isNotNull()).select("page_id", "html"))
               .select("page_id", "card_no", "unit_no", "price_text", "address",
                       price_amount(F.col("price_text")).alias("price_amount"))
               .join(fetches, "page_id"))
    order = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    ranked = records.withColumn("_r", F.dense_rank().over(order)).where(F.col("_r") <= 2)
    fields = ("fetched_at", "price_text", "price_amount", "address")

    def side(r: int):
        return F.max(F.when(F.col("_r") == r, F.struct(*fields)))

    pair = (ranked.groupBy("url", "card_no", "unit_no").agg(side(2).alias("_e"), side(1).alias("_l"))
            .where(F.col("_e").isNotNull() & F.col("_l").isNotNull())
            .select("url", "card_no", "unit_no",
                    *[F.col(f"_e.{c}").alias(f"earlier_{c}") for c in fields],
                    *[F.col(f"_l.{c}").alias(f"latest_{c}") for c in fields]))
    amounts_differ = ~F.col("earlier_price_amount").eqNullSafe(F.col("latest_price_amount"))
    texts_differ = (F.col("earlier_price_amount").isNull() & F.col("latest_price_amount").isNull()
                    & ~F.col("earlier_price_text").eqNullSafe(F.col("latest_price_text")))
    page_no = F.floor(F.try_divide(url_param(F.col("url"), "from"), url_param(F.col("url"), "pageSize")))
    return pair.where(amounts_differ | texts_differ).select(
        "url", page_no.cast("int").alias("page_no"), "card_no", "unit_no",
        "earlier_fetched_at", "latest_fetched_at", "earlier_price_text", "latest_price_text",
        "earlier_price_amount", "latest_price_amount",
        (F.col("latest_price_amount") - F.col("earlier_price_amount")).alias("price_change"),
        "earlier_address", "latest_address")


def listing_card_price_history(spark: SparkSession, base: str) -> DataFrame:
    """Price of every card at every stored fetch, by the card's own id, to follow a property between result pages."""
    ship_package(spark)
    pages = load(spark, base, "listing_crawls", "page_id", "url", "fetched_at", "html").where("html is not null")
    page_no = F.floor(F.try_divide(url_param(F.col("url"), "from"), url_param(F.col("url"), "pageSize"))).cast("int")
    cards = extract_card_prices(pages.withColumn("page_no", page_no), ["page_id", "fetched_at", "page_no"])
    return cards.select("card_id", "page_id", "unit_no", "fetched_at", "page_no", "price_text", price_amount(F.col("price_text")).alias("price_amount"))


FILLED = {"beds": "beds_filled", "baths": "baths_filled", "area_m2": "area_filled"}


@tidy
def listing_fill_missing(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Completion job: missing beds, baths and floor areas of cleaned listings take the median of their property type.

    A type without a value takes the median over all listings. Of an even number of values the lower middle one counts,
    so that every filled value is one that some listing has. The completed table is written and returned.
    """
    rows = cut_lineage(cleaned_listings(spark, base).select("page_id", "card_no", "unit_no", "property_type", *FILLED), "cleaned-listings")
    values = rows.select("property_type", F.inline(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in FILLED])))
    typical = lambda keys: exact_ranks(values, [*keys, "measure"], [0.5], interpolate=False)
    wide = lambda df, keys, name: df.groupBy(*keys).agg(*[F.max(F.when(F.col("measure") == c, F.col("quantiles")[0])).alias(f"_{name}_{c}") for c in FILLED])
    by_type = wide(typical(["property_type"]).where("property_type is not null"), ["property_type"], "type")
    overall = wide(typical([]), [], "all").first()
    known = rows.join(by_type, "property_type", "left")
    filled = lambda c: F.coalesce(c, f"_type_{c}", F.lit(overall[f"_all_{c}"])).cast(rows.schema[c].dataType)
    done = known.select("page_id", "card_no", "unit_no", "property_type", *[filled(c).alias(c) for c in FILLED],
                        *[(F.col(c).isNull() & filled(c).isNotNull()).alias(flag) for c, flag in FILLED.items()])
    path = out_dir or output_path(spark, "listings", "completed")
    io.write_parquet(done, path)
    return spark.read.parquet(path)


SIGHTED = "page_id bigint, fetched_at timestamp_ntz, cards array<struct<card_id: string, unit_no: int, price_amount: bigint>>"


def read_new_pages(spark: SparkSession, base: str, pages_read: str) -> DataFrame:
    """Add the crawled pages that ``pages_read`` lacks to it, one row each with the page's cards; returns the whole table.

    A page and the record that it was read are one row, so a run that breaks off leaves no page half read. Only new
    pages are parsed, and other parts of the crawl table are skipped by their range of page ids.
    """
    ship_package(spark)
    table = spark.read.schema(SIGHTED)
    known = table.parquet(pages_read) if exists(spark, pages_read) else spark.createDataFrame([], SIGHTED)
    crawled = load(spark, base, "listing_crawls", "page_id", "fetched_at", "html").where("html is not null")
    new = cut_lineage(crawled.select("page_id").distinct().join(known.select("page_id"), "page_id", "left_anti"), "new-pages")
    first, last = new.agg(F.min("page_id"), F.max("page_id")).first()
    if first is None:
        return known
    pages = crawled.where(F.col("page_id").between(first, last)).join(new, "page_id", "left_semi")
    cards = extract_card_prices(pages, ["page_id"]).groupBy("page_id").agg(F.collect_list(F.struct("card_id", F.col("unit_no").cast("int").alias("unit_no"), price_amount(F.col("price_text")).cast("bigint").alias("price_amount"))).alias("cards"))
    rows = crawled.select("page_id", "fetched_at").join(new, "page_id", "left_semi").groupBy("page_id").agg(F.max("fetched_at").alias("fetched_at")).join(cards, "page_id", "left")
    rows.write.mode("append").parquet(pages_read)
    return table.parquet(pages_read)


@tidy
def listing_status_refresh(spark: SparkSession, base: str, idle_days: int = 3, out_dir: str | None = None) -> DataFrame:
    """Refresh job: how long each advertised property was offered, how its price changed, and whether it is gone.

    A property is gone if the latest crawled page is more than ``idle_days`` younger than the last one that shows it. Each
    run reads the pages that are new since the last one, keeps their cards beside the properties table and replaces
    that. Without ``out_dir`` the cards are kept for each crawl table apart.
    """
    path = out_dir or output_path(spark, "listings", f"status-{hashlib.sha1(base.rstrip('/').encode()).hexdigest()[:12]}")
    pages = read_new_pages(spark, base, posixpath.join(path, "pages_read"))
    seen = cut_lineage(pages.select("page_id", "fetched_at", F.inline("cards")), "sightings")
    who, when = ["card_id", "unit_no"], F.struct("fetched_at", "page_id")
    before = F.lag("price_amount").over(Window.partitionBy(*who).orderBy("fetched_at", "page_id"))
    prices = seen.where("price_amount is not null").withColumn("_changed", F.col("price_amount") != before).groupBy(*who).agg(
        F.min_by("price_amount", when).alias("first_price"), F.max_by("price_amount", when).alias("last_price"), F.count_if("_changed").alias("price_changes"))
    spans = seen.groupBy(*who).agg(F.count("*").alias("sightings"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"))
    latest = pages.select(F.max("fetched_at")).scalar()
    gone = F.timestamp_add("DAY", F.lit(idle_days), F.col("last_seen")) < latest
    done = spans.join(prices, who, "left").select(*who, "sightings", "first_seen", "last_seen", "first_price", "last_price",
                                                  F.coalesce("price_changes", F.lit(0)).cast("bigint").alias("price_changes"), gone.alias("gone"))
    io.write_parquet(done, posixpath.join(path, "properties"))
    return spark.read.parquet(posixpath.join(path, "properties"))
