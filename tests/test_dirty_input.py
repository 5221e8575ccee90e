"""Odd pages and fields, made up for these tests, that must neither stop a job nor lose rows."""

from pyspark.sql import functions as F

from strata.functions.prices import region_candidate
from strata.operators.extract import listing_records
from strata.sources import io

CARD = '<li class="result-card"><p class="card-address">{}</p><p class="card-detail">{}</p></li>'


def test_unknown_marked_section_keeps_later_cards():
    page = CARD.format("A", "3 Bed") + "<![foo[ b ]]>" + CARD.format("B", "2 Bed")
    assert [r[4] for r in listing_records(1, page)] == ["A", "B"]


def test_count_beyond_32_bits_is_null():
    assert listing_records(1, CARD.format("A", "99999999999 Bed"))[0][6] is None


def test_quotes_survive_delimited_text(spark, scratch):
    rows = [('"The Lodge", Main St', "a"), ('say "x"', "b,c")]
    path = io.write_delimited(spark.createDataFrame(rows, "a string, b string"), f"{scratch}/quotes", sep=",", header=True)
    assert sorted(map(tuple, io.read_csv(spark, path).collect())) == sorted(rows)


def test_only_a_leading_county_mark_goes(spark):
    rows = spark.createDataFrame([("1 Main St, Co. Clare",), ("Smith & Co. Yard",), ("x,  Co. Kerry ",)], "a string")
    assert [r[0] for r in rows.select(region_candidate(F.col("a"))).collect()] == ["Clare", "Smith & Co. Yard", "Kerry"]
