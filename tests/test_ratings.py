import pytest
from pyspark.sql import functions as F

from strata.operators import relational
from strata.plans import ratings, ratings_sql
from tests.conftest import odd_dir, sf_dir
from tests.oracle import assert_matches, duck

CASES = [
    (ratings.popular_films, ratings_sql.POPULAR_FILMS_SQL),
    (ratings.highly_rated_breakdown, ratings_sql.HIGHLY_RATED_BREAKDOWN_SQL),
    (ratings.most_active_users, ratings_sql.MOST_ACTIVE_USERS_SQL),
    (ratings.top_users_by_mean, ratings_sql.TOP_USERS_BY_MEAN_SQL),
    (ratings.user_activity_report, ratings_sql.USER_ACTIVITY_REPORT_SQL),
    (ratings.rating_distribution, ratings_sql.RATING_DISTRIBUTION_SQL),
    (ratings.most_common_rating, ratings_sql.MOST_COMMON_RATING_SQL),
    (ratings.genre_rating_distribution, ratings_sql.GENRE_RATING_DISTRIBUTION_SQL),
    (ratings.film_titles, ratings_sql.FILM_TITLES_SQL),
    (ratings.film_genres, ratings_sql.FILM_GENRES_SQL),
    (ratings.ratings_load_clean, ratings_sql.RATINGS_LOAD_CLEAN_SQL),
    (ratings.genre_mean_rating, ratings_sql.GENRE_MEAN_RATING_SQL),
    (ratings.ratings_by_year, ratings_sql.RATINGS_BY_YEAR_SQL),
    (ratings.film_reception_by_year, ratings_sql.FILM_RECEPTION_BY_YEAR_SQL),
    (ratings.user_genre_affinity, ratings_sql.USER_GENRE_AFFINITY_SQL),
    (ratings.films_liked_together, ratings_sql.FILMS_LIKED_TOGETHER_SQL),
]


@pytest.mark.parametrize("base", [sf_dir("0.01"), odd_dir()], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, base, query, sql):
    assert_matches(query(spark, base), duck(base), sql)


def test_title_split_examples(spark):
    from strata.functions.text import title_and_year
    df = spark.createDataFrame(
        [("Harbour, The (1999)",), ("Tide 3 (1930-1932)",), ("No Year Here",), (None,),
         ("  Padded (2001) ",), ("Inner  Space (1987)",)], "title string")
    name, year = title_and_year(F.col("title"))
    got = [tuple(r) for r in df.select(name, year).collect()]
    assert got == [("Harbour, The", 1999), ("Tide 3 (1930-1932)", None), ("No Year Here", None),
                   (None, None), ("Padded", 2001), ("Inner  Space", 1987)]


def test_breakdown_levels_are_null_not_zero(spark):
    rows = spark.createDataFrame([(1, 1, 5.0), (2, 1, 5.0), (3, 1, 4.0), (4, 1, 3.5)],
                                 "user_id long, film_id long, rating double")
    titles = spark.createDataFrame([(1, "A")], "film_id long, title string")
    out = ratings.rating_breakdown(rows, titles).collect()
    assert [tuple(r) for r in out] == [(1, "A", 3, 2, None, 1)]


def test_report_refresh_is_idempotent(spark, scratch):
    import os
    out = os.path.join(scratch, "refresh")
    first = {r.report: r.row_count for r in ratings.ratings_report_refresh(spark, sf_dir("0.01"), out).collect()}
    second = {r.report: r.row_count for r in ratings.ratings_report_refresh(spark, sf_dir("0.01"), out).collect()}
    assert first == second
    assert first["popular_films"] == 10
    assert spark.table("rating_distribution").count() == first["rating_distribution"]


def test_pairs_of_a_busy_user_are_dealt_out(spark):
    likes = spark.createDataFrame([(1, f) for f in range(30)] + [(2, 3), (2, 7)], "user_id long, film_id long")
    films = spark.createDataFrame([(f, f"Film {f}") for f in range(30)], "film_id long, title string")
    found = [ratings.liked_together(likes, films, 40, per_task).collect() for per_task in (4, 1000)]
    assert sorted(found[0]) == sorted(found[1]) and len(found[0]) == 30 * 29
    assert [tuple(r) for r in found[0] if r.users == 2] in ([(3, 1, 7, "Film 7", 2), (7, 1, 3, "Film 3", 2)], [(7, 1, 3, "Film 3", 2), (3, 1, 7, "Film 7", 2)])


def test_more_film_pairs_are_shared_by_more_tasks(spark, monkeypatch):
    likes = spark.range(200).select(F.col("id").alias("user_id"), F.explode(F.array(*[F.pmod(F.xxhash64("id", F.lit(n)), F.lit(100)) + 100 * n for n in range(3)])).alias("film_id"))
    films = spark.range(300).select(F.col("id").alias("film_id"), F.col("id").cast("string").alias("title"))
    usual = ratings.liked_together(likes, films).collect()
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 50)  # 600 pairs in all
    spread = ratings.liked_together(likes, films)
    assert sorted(spread.collect()) == sorted(usual)
    assert spread._jdf.queryExecution().optimizedPlan().toString().count(", 12") >= 2
