"""Film ratings: load and clean, then the rating reports.

Every report works on *ratings*: the distinct rows of ``film_ratings`` with a
rating, whose film is in ``films``. Titles are cleaned by
:func:`strata.functions.text.title_and_year`, and reports group by the
cleaned title, so remakes with equal titles merge.

Scale notes. Film popularity and user activity are heavily skewed, so the
per-film reports aggregate ratings by ``film_id`` *before* joining to the
films table (map-side combined, at most one row per film and level reaches
the join), and the per-user reports rely on adaptive skew splitting for the
semi join on ``film_id``. Every top-k is a sort plus limit, which Spark runs
as a per-task top-k.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import split_tokens, title_and_year
from strata.operators.factors import Factorization
from strata.operators.ml import int_id_maps, run_concurrently
from strata.operators.relational import drop_copies, tasks_for, top_k, top_k_per_group
from strata.operators.vectors import top_k_similar
from strata.session import cut_lineage, output_path, tidy
from strata.sources import io
from strata.sources.io import exists
from strata.sources.tables import load

RATING_DISTRIBUTION_SCHEMA = T.StructType([T.StructField("rating", T.DoubleType()),
                                           T.StructField("rating_count", T.LongType())])


# ---------------------------------------------------------------- inputs

def distinct_ratings(spark: SparkSession, base: str, min_rating: float | None = None) -> DataFrame:
    """Distinct rating rows with a non-NULL rating (optionally at least ``min_rating``)."""
    r = load(spark, base, "film_ratings").where(F.col("rating").isNotNull())
    if min_rating is not None:
        r = r.where(F.col("rating") >= min_rating)
    return drop_copies(r)


def film_titles_frame(films: DataFrame) -> DataFrame:
    """(film_id, title, year) with the title split from its year, one row per distinct pair."""
    f = films.select("film_id", "title").distinct()
    name, year = title_and_year(F.col("title"))
    return f.select("film_id", name.alias("title"), year.alias("year"))


def film_genres_frame(films: DataFrame) -> DataFrame:
    """Distinct (film_id, genre) pairs from the pipe-separated genre lists."""
    return (films.select("film_id", F.explode(split_tokens(F.col("genres"), "|")).alias("genre"))
                 .distinct())


def titles(spark: SparkSession, base: str) -> DataFrame:
    return film_titles_frame(load(spark, base, "films", "film_id", "title"))


def film_ids(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "films", "film_id").distinct()


# ---------------------------------------------------------------- report cores

def popular_titles(ratings: DataFrame, film_titles: DataFrame, k: int = 10) -> DataFrame:
    per_film = ratings.groupBy("film_id").agg(F.count("*").alias("n"))
    per_title = (per_film.join(film_titles.select("film_id", "title"), "film_id")
                         .groupBy("title").agg(F.sum("n").alias("rating_count")))
    ranked = top_k(per_title, [F.col("rating_count").desc(), F.col("title").asc()], k)
    return ranked.select("rank", "title", "rating_count")


def rating_breakdown(ratings: DataFrame, film_titles: DataFrame, minimum: float = 4.0,
                     levels: tuple = (5.0, 4.5, 4.0), names: tuple = ("at_5", "at_4_5", "at_4"),
                     k: int = 10) -> DataFrame:
    """Top titles by number of ratings at or above ``minimum``, with per-level counts.

    One aggregation computes the total and every level; a level nobody gave
    is NULL rather than 0.
    """
    high = ratings.where(F.col("rating") >= minimum)
    per_film = high.groupBy("film_id").agg(
        F.count("*").alias("high_count"),
        *[F.count_if(F.col("rating") == lv).alias(nm) for lv, nm in zip(levels, names)])
    per_title = (per_film.join(film_titles.select("film_id", "title"), "film_id")
                         .groupBy("title")
                         .agg(F.sum("high_count").alias("high_count"),
                              *[F.nullif(F.sum(nm), F.lit(0)).alias(nm) for nm in names]))
    ranked = top_k(per_title, [F.col("high_count").desc(), F.col("title").asc()], k)
    return ranked.select("rank", "title", "high_count", *names)


def user_stats(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Per user: mean rating and number of ratings of films in ``films``."""
    kept = ratings.join(films.select("film_id"), "film_id", "left_semi")
    return kept.groupBy("user_id").agg(F.avg("rating").alias("mean_rating"),
                                       F.count("*").alias("rating_count"))


def rating_counts(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Ratings per rating value; pre-counted per film so the join sees one row per (film, value)."""
    per_film = ratings.groupBy("film_id", "rating").agg(F.count("*").alias("n"))
    return (per_film.join(films.select("film_id"), "film_id", "left_semi")
                    .groupBy("rating").agg(F.sum("n").alias("rating_count")))


def genre_rating_counts(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """Ratings per (genre, value); a rating counts once in each genre of its film."""
    per_film = ratings.groupBy("film_id", "rating").agg(F.count("*").alias("n"))
    return (per_film.join(genres, "film_id")
                    .groupBy("genre", "rating").agg(F.sum("n").alias("rating_count")))


def most_active(stats: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(stats, [F.col("rating_count").desc(), F.col("user_id").asc()], k)
    return ranked.select("rank", "user_id", "rating_count")


def top_by_mean(stats: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(stats, [F.col("mean_rating").desc(), F.col("user_id").asc()], k)
    return ranked.select("rank", "user_id", "mean_rating", "rating_count")


def activity_report(stats: DataFrame, k: int = 10) -> DataFrame:
    by_count = top_k(stats, [F.col("rating_count").desc(), F.col("user_id").asc()], k)
    by_mean = top_k(stats, [F.col("mean_rating").desc(), F.col("user_id").asc()], k)
    cols = ["list", "user_id", "mean_rating", "rating_count"]
    return (by_count.withColumn("list", F.lit("by_count")).select(*cols)
                    .unionByName(by_mean.withColumn("list", F.lit("by_mean")).select(*cols)))


def most_common(counts: DataFrame) -> DataFrame:
    return counts.orderBy(F.col("rating_count").desc(), F.col("rating").asc()).limit(1)


# ---------------------------------------------------------------- queries

def popular_films(spark: SparkSession, base: str) -> DataFrame:
    """The ten titles with the most ratings."""
    return popular_titles(distinct_ratings(spark, base), titles(spark, base))


def highly_rated_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Top ten titles by ratings of 4 or more, with the count at 5, 4.5 and 4."""
    # The >= 4 filter is applied before the distinct so it reaches the scan.
    return rating_breakdown(distinct_ratings(spark, base, min_rating=4.0), titles(spark, base))


def most_active_users(spark: SparkSession, base: str) -> DataFrame:
    """The ten users with the most ratings."""
    return most_active(user_stats(distinct_ratings(spark, base), film_ids(spark, base)))


def top_users_by_mean(spark: SparkSession, base: str) -> DataFrame:
    """The ten users with the highest mean rating (no minimum count)."""
    return top_by_mean(user_stats(distinct_ratings(spark, base), film_ids(spark, base)))


def user_activity_report(spark: SparkSession, base: str) -> DataFrame:
    """Both top-ten user lists appended; a user in both appears once per list."""
    return activity_report(user_stats(distinct_ratings(spark, base), film_ids(spark, base)))


def rating_distribution(spark: SparkSession, base: str, out_dir: str | None = None,
                        table: str = "rating_distribution") -> DataFrame:
    """Ratings per value, written as tab-separated text and reloaded as a table."""
    counts = rating_counts(distinct_ratings(spark, base), film_ids(spark, base))
    path = out_dir or output_path(spark, "reports", "rating_distribution")
    io.write_delimited(counts, path, sep="\t", header=False)
    return io.reload_table(spark, table, path, RATING_DISTRIBUTION_SCHEMA)


def most_common_rating(spark: SparkSession, base: str) -> DataFrame:
    """The most frequent rating value with its count (ties to the smaller value)."""
    return most_common(rating_counts(distinct_ratings(spark, base), film_ids(spark, base)))


def genre_rating_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Ratings per genre and value."""
    genres = film_genres_frame(load(spark, base, "films", "film_id", "genres"))
    return genre_rating_counts(distinct_ratings(spark, base), genres)


def film_titles(spark: SparkSession, base: str) -> DataFrame:
    """Each film's cleaned title and release year."""
    return titles(spark, base)


def film_genres(spark: SparkSession, base: str) -> DataFrame:
    """One row per film and genre."""
    return film_genres_frame(load(spark, base, "films", "film_id", "genres"))


def ratings_load_clean(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The ratings load job.

    Reads both inputs with declared schemas, removes repeated rows, splits
    titles, joins ratings to films and replaces three tables under
    ``out_dir``: ``joined_ratings`` (film_id, title, year, user_id, rating,
    rated_at), ``film_genres`` and ``film_titles``. Ratings with a NULL
    rating are kept. Returns the written joined ratings.
    """
    out = out_dir or output_path(spark, "ratings")
    films = load(spark, base, "films")
    film_titles_df = film_titles_frame(films)
    ratings = drop_copies(load(spark, base, "film_ratings"))
    joined = (ratings.join(film_titles_df, "film_id")
                     .select("film_id", "title", "year", "user_id", "rating", "rated_at"))
    io.write_parquet(joined, posixpath.join(out, "joined_ratings"))
    io.write_parquet(film_genres_frame(films), posixpath.join(out, "film_genres"))
    io.write_parquet(film_titles_df, posixpath.join(out, "film_titles"))
    return spark.read.parquet(posixpath.join(out, "joined_ratings"))


REPORTS = ("popular_films", "highly_rated_breakdown", "most_active_users", "top_users_by_mean",
           "user_activity_report", "rating_distribution", "most_common_rating",
           "genre_rating_distribution")


def ratings_report_refresh(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The reporting job: load once, run every report, replace one folder per report.

    The joined ratings are written once by :func:`ratings_load_clean` and all
    reports read that table, so the raw inputs are scanned and de-duplicated
    a single time. Each report is replaced as headerless tab-separated text;
    the rating distribution is also reloaded as a catalogue table.
    Returns (report, row_count) per report.
    """
    out = out_dir or output_path(spark, "reports")
    loaded = posixpath.join(out, "_loaded")
    joined = ratings_load_clean(spark, base, loaded)
    ratings = joined.where(F.col("rating").isNotNull()).select("film_id", "user_id", "rating")
    tdf = spark.read.parquet(posixpath.join(loaded, "film_titles"))
    gdf = spark.read.parquet(posixpath.join(loaded, "film_genres"))
    fids = tdf.select("film_id")
    stats = user_stats(ratings, fids)
    counts = rating_counts(ratings, fids)
    reports = {
        "popular_films": popular_titles(ratings, tdf),
        "highly_rated_breakdown": rating_breakdown(ratings, tdf),
        "most_active_users": most_active(stats),
        "top_users_by_mean": top_by_mean(stats),
        "user_activity_report": activity_report(stats),
        "rating_distribution": counts,
        "most_common_rating": most_common(counts),
        "genre_rating_distribution": genre_rating_counts(ratings, gdf),
    }
    def export(name: str) -> tuple[str, int]:
        path = posixpath.join(out, name)
        written = io.export_query(reports[name], path)
        if name == "rating_distribution":
            io.reload_table(spark, "rating_distribution", path, RATING_DISTRIBUTION_SCHEMA)
        return name, written

    # Each report is a small job over the same loaded table; submitting them
    # together keeps the executors busy instead of idling between jobs.
    rows = run_concurrently([lambda n=n: export(n) for n in REPORTS])
    return spark.createDataFrame(rows, "report string, row_count bigint")


def genre_mean_rating(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating and rating count per genre; a rating counts once in each genre of its film.

    Ratings are summed per film first, so the join to the film-genre pairs
    sees one row per film however popular it is.
    """
    per_film = distinct_ratings(spark, base).groupBy("film_id").agg(
        F.sum("rating").alias("_s"), F.count("*").alias("_n"))
    genres = film_genres_frame(load(spark, base, "films", "film_id", "genres"))
    per_genre = per_film.join(genres, "film_id").groupBy("genre").agg(
        F.sum("_s").alias("_s"), F.sum("_n").alias("rating_count"))
    return per_genre.select("genre", (F.col("_s") / F.col("rating_count")).alias("mean_rating"), "rating_count")


def ratings_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Ratings and mean rating per calendar year (UTC) of the rating time."""
    day = F.date_from_unix_date(F.floor(F.col("rated_at") / 86400).cast("int"))
    per_film = (distinct_ratings(spark, base).groupBy("film_id", F.year(day).alias("year"))
                .agg(F.sum("rating").alias("_s"), F.count("*").alias("_n")))
    kept = per_film.join(film_ids(spark, base), "film_id", "left_semi")
    return kept.groupBy("year").agg(F.sum("_n").alias("rating_count"), (F.sum("_s") / F.sum("_n")).alias("mean_rating"))


def film_reception_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Per film and calendar year (UTC) of rating: rating count, mean rating and the
    change of the mean since the film's previous rated year.

    Films whose mean moves a lot between years are titles whose reception
    changed over time. Ratings are summed per (film, year) before the join to
    the titles, so a popular film reaches the join as one row per year; the
    change is a window over those few yearly rows of each film.
    """
    day = F.date_from_unix_date(F.floor(F.col("rated_at") / 86400).cast("int"))
    per_year = (distinct_ratings(spark, base).groupBy("film_id", F.year(day).alias("rated_year"))
                .agg(F.count("*").alias("rating_count"), F.avg("rating").alias("mean_rating")))
    by_film = Window.partitionBy("film_id").orderBy("rated_year")
    return (per_year.join(titles(spark, base), "film_id")
            .select("film_id", "title", "rated_year", "rating_count", "mean_rating",
                    (F.col("mean_rating") - F.lag("mean_rating").over(by_film)).alias("mean_change")))


def user_genre_affinity(spark: SparkSession, base: str) -> DataFrame:
    """Per user and genre: rating count, mean rating, and the offset of that mean from
    the user's mean over all their ratings; a rating counts once in each genre of its film.

    A positive offset marks a genre the user rates above their own habit, a
    feature for genre-aware recommendation. The ratings are read and
    de-duplicated once: each rating row is emitted once per genre of its film
    and once more under a NULL genre standing for all of the user's ratings,
    so one partial (map-side) aggregation gives both the genre means and the
    user means. The user mean reaches the genre rows by a window over each
    user's aggregated rows (one per genre), not over raw ratings. The join to
    the films is left to adaptive execution, which broadcasts the films when
    they are small and splits the partitions of very popular films otherwise.
    """
    films = load(spark, base, "films", "film_id", "genres").distinct()
    tokens = F.coalesce(F.array_distinct(split_tokens(F.col("genres"), "|")), F.array().cast("array<string>"))
    with_all = F.concat(tokens, F.array(F.lit(None).cast("string")))
    rows = (distinct_ratings(spark, base).select("user_id", "film_id", "rating")
            .join(films.select("film_id", with_all.alias("_genres")), "film_id")
            .select("user_id", F.explode("_genres").alias("genre"), "rating"))
    stats = rows.groupBy("user_id", "genre").agg(F.count("*").alias("rating_count"),
                                                 F.avg("rating").alias("mean_rating"))
    user_mean = F.max(F.when(F.col("genre").isNull(), F.col("mean_rating"))).over(Window.partitionBy("user_id"))
    return (stats.select("*", user_mean.alias("_user_mean")).where(F.col("genre").isNotNull())
            .select("user_id", "genre", "rating_count", "mean_rating",
                    (F.col("mean_rating") - F.col("_user_mean")).alias("mean_offset")))


#: Liked films of one user that a task pairs with the user's others.
LIKES_PER_TASK = 1000


def liked_together(likes: DataFrame, films: DataFrame, k: int = 10, likes_per_task: int = LIKES_PER_TASK) -> DataFrame:
    """For each film, the ``k`` films that most users like too, from distinct rows (user_id, film_id).

    Each pair of a user's films is counted once. The pairs of a user who likes very many films are dealt over several
    tasks. If users share few pairs, as when there are more possible pairs than counted ones, the number of tasks that
    add up and rank them follows from the number of pairs; else they are added up in the tasks before the shuffle. Ties
    go to the smaller film id.
    """
    per_user = likes.groupBy("user_id").agg(F.count("*").alias("_n"))
    counted = per_user.agg(F.sum(F.col("_n") * (F.col("_n") - 1) / 2)).first()[0] or 0
    possible = likes.select("film_id").distinct().count() ** 2 / 2
    tasks = tasks_for(likes.sparkSession, int(counted)) if counted < possible else None
    spread = lambda df, *by: df.repartition(tasks, *by) if tasks else df
    likes = likes.join(per_user.select("user_id", F.ceil(F.col("_n") / likes_per_task).cast("int").alias("_pieces")), "user_id")
    one = likes.select("user_id", F.pmod(F.xxhash64("film_id"), F.col("_pieces")).cast("int").alias("_piece"), "film_id")
    other = likes.select("user_id", F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1)).alias("_piece"), F.col("film_id").alias("other_id"))
    pairs = one.join(other, ["user_id", "_piece"]).where("film_id < other_id").select("film_id", "other_id")
    pairs = spread(pairs, "film_id", "other_id").groupBy("film_id", "other_id").agg(F.count("*").alias("users"))
    ways = F.array(F.struct("film_id", "other_id"), F.struct(F.col("other_id").alias("film_id"), F.col("film_id").alias("other_id")))
    partners = spread(pairs.select(F.explode(ways).alias("_w"), "users").select("_w.*", "users"), "film_id")
    best = top_k_per_group(partners, ["film_id"], [F.col("users").desc(), F.col("other_id")], k)
    titles = films.select(F.col("film_id").alias("other_id"), F.col("title").alias("other_title")).dropDuplicates(["other_id"])
    return best.join(titles, "other_id").select("film_id", "rank", "other_id", "other_title", "users")


def films_liked_together(spark: SparkSession, base: str) -> DataFrame:
    """People who liked this film also liked: the ten other films with the most users who rate both 4 or more."""
    films = load(spark, base, "films", "film_id", "title")
    likes = load(spark, base, "film_ratings", "user_id", "film_id", "rating").where("rating >= 4 and not isnan(rating)")
    return liked_together(likes.select("user_id", "film_id").distinct().join(films, "film_id", "left_semi"), films)


# ---------------------------------------------------------------- active users and films per day

#: Ratings from the years 1970 to 9999, in epoch seconds.
DATED = (0, 253_402_300_799)
#: Size of the sketches that count different ids: errors of over 5 % are beyond six standard deviations.
SKETCH_BITS = 14
DAY_SUMMARY = "day date, rows_seen bigint, ratings bigint, users binary, films binary, year int"


def summarise_days(spark: SparkSession, base: str, path: str) -> DataFrame:
    """One summary per day of ratings at ``path``, brought up to date: number of ratings, and sketches of users and films.

    Days are compared by their number of rows, for which only the times are read. The ratings of new and changed days
    alone are read again, and only the years with such days are replaced.
    """
    day = F.date_from_unix_date(F.floor(F.col("rated_at") / 86_400).cast("int"))
    rows = load(spark, base, "film_ratings").where(F.col("rated_at").between(*DATED))
    now = cut_lineage(rows.select(day.alias("day")).groupBy("day").agg(F.count("*").alias("rows_now")), "days-now")
    table = spark.read.schema(DAY_SUMMARY)
    known = table.parquet(path) if exists(spark, path) else spark.createDataFrame([], DAY_SUMMARY)
    both = now.join(known.select("day", "rows_seen"), "day", "full").where(~F.col("rows_now").eqNullSafe(F.col("rows_seen")))
    changed = cut_lineage(both.select("day", "rows_now"), "changed-days")
    first, last = changed.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return known
    seconds = lambda d: F.unix_date(F.lit(d)).cast("bigint") * 86_400
    again = rows.where((F.col("rated_at") >= seconds(first)) & (F.col("rated_at") < seconds(last) + 86_400)).withColumn("day", day).join(changed.select("day"), "day", "left_semi")
    fresh = again.where("rating is not null").distinct().groupBy("day").agg(
        F.count("*").alias("ratings"), F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"), F.hll_sketch_agg("film_id", SKETCH_BITS).alias("films"))
    fresh = changed.where("rows_now is not null").join(fresh, "day", "left").withColumnRenamed("rows_now", "rows_seen").withColumn("year", F.year("day"))
    years = changed.select(F.year("day").alias("year")).distinct()
    kept = known.join(years, "year", "left_semi").join(changed, "day", "left_anti")
    whole = cut_lineage(fresh.select(known.columns).unionByName(kept.select(known.columns)), "day-summaries")
    whole.repartition("year").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(path)
    return table.parquet(path).join(now.select("day"), "day", "left_semi")


def active_raters_daily(spark: SparkSession, base: str, days: int = 30, out_dir: str | None = None) -> DataFrame:
    """For each day with ratings: ratings, different users and different films of the ``days`` days up to it.

    Users and films are counted from mergeable sketches, one per day, which are kept for the next run; their numbers are
    estimates within 5 %. Without ``out_dir`` they are kept for each ratings table apart.
    """
    path = out_dir or output_path(spark, "ratings", f"day-summaries-{hashlib.sha1(base.rstrip('/').encode()).hexdigest()[:12]}")
    summaries = summarise_days(spark, base, path).where("ratings is not null")
    spread = summaries.select(F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"), "ratings", "users", "films")
    merged = spread.groupBy("day").agg(F.sum("ratings").alias("ratings"), *[F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c) for c in ("users", "films")])
    return merged.join(summaries.select("day"), "day", "left_semi")


# ---------------------------------------------------------------- recommendations

@tidy
def film_recommend(spark: SparkSession, base: str, n: int = 10, seed: int = 1, out_dir: str | None = None) -> DataFrame:
    """Recommender job: the ``n`` films that each user hasn't rated and is likely to rate highest.

    A factorisation of all ratings predicts; a user's latest rating of a film counts. It is also fitted without each
    user's latest rating and tested on those; its error is written beside that of the films' mean ratings. The
    recommendations table is written and returned.
    """
    films = load(spark, base, "films", "film_id", "title").dropDuplicates(["film_id"])
    valid = load(spark, base, "film_ratings").where("rating between 0.5 and 5").join(films, "film_id", "left_semi")
    latest = valid.groupBy("user_id", "film_id").agg(F.max(F.struct("rated_at", "rating")).alias("_r")).select("user_id", "film_id", "_r.rating", "_r.rated_at")
    last = F.row_number().over(Window.partitionBy("user_id").orderBy(F.col("rated_at").desc(), "film_id")) == 1
    rows = cut_lineage(latest.withColumn("last", last), "latest-ratings")
    maps = int_id_maps(rows, ["user_id", "film_id"])
    names = {"item": "film_id", "value": "rating"}
    path = out_dir or output_path(spark, "ratings", "film_recommendations")

    known, hidden = rows.where("not last"), rows.where("last")
    if known.limit(1).count():
        means = known.groupBy("film_id").agg(F.avg("rating").alias("mean"))
        tested = Factorization(known, maps, seed, **names).predict(hidden, 0.5, 5.0).join(means, "film_id", "left").withColumn("mean", F.coalesce("mean", known.select(F.avg("rating")).scalar()))
        rmse = lambda c: F.sqrt(F.avg((F.col(c) - F.col("rating")) ** 2))
        io.write_parquet(tested.agg(F.count("*").alias("n_test"), rmse("prediction").alias("rmse"), rmse("mean").alias("rmse_of_means")), posixpath.join(path, "test_errors"))

    if not rows.limit(1).count():
        io.write_parquet(spark.createDataFrame([], "user_id bigint, rank int, film_id bigint, title string, predicted double"), posixpath.join(path, "films"))
        return spark.read.parquet(posixpath.join(path, "films"))
    model = Factorization(rows, maps, seed, **names)
    best = top_k_similar(cut_lineage(model.users, "user-factors"), cut_lineage(model.items, "film-factors"), n, query_id="user_id", cand_id="film_id", metric="dot",
                         exclude_self=False, exclude=rows.select("user_id", "film_id"), out_id="film_id", score="predicted")
    io.write_parquet(best.join(films, "film_id").select("user_id", "rank", "film_id", "title", "predicted"), posixpath.join(path, "films"))
    return spark.read.parquet(posixpath.join(path, "films"))
