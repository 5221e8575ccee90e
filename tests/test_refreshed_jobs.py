"""Jobs that keep what earlier runs read, and jobs with models or medians over ratings and listings, against brute force."""

import collections
import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.plans import listings, ratings
from tests.conftest import odd_dir, sf_dir


def written(folder, **tables) -> str:
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return str(folder)


def test_properties_are_the_same_in_one_run_or_several(spark, tmp_path):
    base = sf_dir("0.01")
    pages = spark.read.parquet(f"{base}/listing_crawls.parquet")
    whole = {tuple(r) for r in listings.listing_status_refresh(spark, base, out_dir=str(tmp_path / "one")).collect()}
    part = lambda keep: written(tmp_path / "base", listing_crawls=pages.where(keep))
    out = str(tmp_path / "many")
    listings.listing_status_refresh(spark, part(F.col("page_id") % 3 == 1), out_dir=out)
    first = {f for f in os.listdir(os.path.join(out, "pages_read")) if f.endswith(".parquet")}
    listings.listing_status_refresh(spark, part(F.col("page_id") % 3 != 1), out_dir=out)
    assert first < {f for f in os.listdir(os.path.join(out, "pages_read")) if f.endswith(".parquet")}
    again = listings.listing_status_refresh(spark, part(F.lit(True)), out_dir=out)
    assert {tuple(r) for r in again.collect()} == whole
    read = [r.page_id for r in spark.read.parquet(os.path.join(out, "pages_read")).collect()]
    assert sorted(read) == sorted(r.page_id for r in pages.where("html is not null").collect())

    history, latest = collections.defaultdict(list), max(r.fetched_at for r in pages.where("html is not null").collect())
    for r in listings.listing_card_price_history(spark, base).collect():
        history[r.card_id, r.unit_no].append((r.fetched_at, r.page_id, r.price_amount))
    want = set()
    for key, seen in history.items():
        seen.sort()
        prices = [p for *_, p in seen if p is not None]
        changes = sum(a != b for a, b in zip(prices, prices[1:]))
        want.add((*key, len(seen), seen[0][0], seen[-1][0], prices[0] if prices else None, prices[-1] if prices else None, changes, seen[-1][0] + dt.timedelta(days=3) < latest))
    assert whole == want


@pytest.mark.parametrize("base", [sf_dir("0.01"), odd_dir()], ids=["sf0.01", "odd"])
def test_missing_values_take_the_median_of_their_type(spark, base, tmp_path):
    rows = listings.cleaned_listings(spark, base).collect()
    found = {(r.page_id, r.card_no, r.unit_no): r for r in listings.listing_fill_missing(spark, base, out_dir=str(tmp_path / "out")).collect()}
    assert len(found) == len(rows)
    for column, flag in listings.FILLED.items():
        values = collections.defaultdict(list)
        for r in rows:
            if r[column] is not None:
                values[None].append(r[column])
                if r.property_type is not None:
                    values[r.property_type].append(r[column])
        median = {k: sorted(v)[(len(v) - 1) // 2] for k, v in values.items()}
        for r in rows:
            got, want = found[r.page_id, r.card_no, r.unit_no], median.get(r.property_type, median.get(None))
            assert got[column] == (want if r[column] is None else r[column]) and got[flag] == (r[column] is None and want is not None)


def test_active_raters_are_counted_over_thirty_days(spark, tmp_path):
    # Made-up ratings: many on few days, days apart, repeated, without a rating, and out of range.
    rng, day = np.random.default_rng(3), 86_400
    days = [20, 21, 49, 50, 51, 400, 11_000]
    rows = [(int(rng.integers(0, 900)), int(rng.integers(0, 60)), float(rng.integers(1, 10)) / 2, int(rng.choice(days)) * day + int(rng.integers(0, day))) for _ in range(6000)]
    rows += rows[:500] + [(1, 1, None, 21 * day), (1, 1, None, 600 * day), (1, 1, 5.0, -day), (1, 1, 5.0, 10 ** 15)]
    late = [(5000 + n, 70, 3.0, 50 * day) for n in range(300)]
    table = lambda r: spark.createDataFrame(r, "user_id bigint, film_id bigint, rating double, rated_at bigint")
    out = str(tmp_path / "days")
    for now in (rows, rows + late, rows + late):
        found = {(r.day - dt.date(1970, 1, 1)).days: r for r in ratings.active_raters_daily(spark, written(tmp_path / "base", film_ratings=table(now)), out_dir=out).collect()}
        kept = {r for r in now if r[2] is not None and 0 <= r[3] < 10 ** 12}
        assert set(found) == {r[3] // day for r in kept}
        for d, r in found.items():
            window = [x for x in kept if d - 29 <= x[3] // day <= d]
            assert r.ratings == len(window)
            for got, want in ((r.users, len({x[0] for x in window})), (r.films, len({x[1] for x in window}))):
                assert abs(got - want) <= max(2, 0.05 * want)


def test_users_get_films_that_their_group_likes(spark, tmp_path):
    # Made-up ratings: each of two groups of users likes the films that the other one dislikes.
    rng = np.random.default_rng(5)
    rows = [(u, f, 5.0 if (u - f) % 2 == 0 else 1.0, int(rng.integers(0, 10 ** 9))) for u in range(60) for f in rng.choice(80, 30, replace=False).tolist()]
    rows += rows[:40] + [(1, 900, 5.0, 1), (2, 3, None, 1), (2, 5, 7.0, 1)]
    base = written(tmp_path / "base", film_ratings=spark.createDataFrame(rows, "user_id bigint, film_id bigint, rating double, rated_at bigint"),
                   films=spark.createDataFrame([(f, "Same", None) for f in range(81)] * 2, "film_id bigint, title string, genres string"))
    found = ratings.film_recommend(spark, base, out_dir=str(tmp_path / "out")).collect()
    rated = {(u, f) for u, f, r, _ in rows}
    assert len(found) == 600 and all((r.user_id, r.film_id) not in rated and r.title == "Same" for r in found)
    assert np.mean([(r.user_id - r.film_id) % 2 == 0 for r in found]) > 0.9
    errors = spark.read.parquet(str(tmp_path / "out" / "test_errors")).first()
    assert errors.n_test == 60 and errors.rmse < errors.rmse_of_means
