"""Music listening: artist pages to tags, tag statistics, and recommenders.

*Tag rows* are one row per artist: the latest (ties: larger page_id) stored
tag page with html, reduced to its first five tags. The winning page per
artist is chosen from the light columns, and pages are parsed where they
are scanned, so page html is never shuffled.

Recommenders answer every new user of ``preferences`` in one job: cold
start by popularity within chosen genres, neighbour voting over genre
vectors, content scoring of each user's preference text, and a
collaborative factorisation model.
"""

from __future__ import annotations


from pyspark.ml.feature import IDF, HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import join_with_blanks
from strata.operators.extract import extract_profiles, extract_tags
from strata.operators.factors import Factorization
from strata.operators.ml import hash_folds, int_id_maps, run_concurrently
from strata.operators.relational import min_support, positions, resolve_names, similar_texts, top_k, top_k_per_group, union_all
from strata.operators.vectors import approx_cosine_neighbors, group_centroids, pca_scores, places_among, settled_clusters, top_k_similar, vector_norm
from strata.session import cut_lineage, output_path, ship_package, tidy
from strata.sources import io
from strata.sources.tables import load

TAGS = [f"tag{i}" for i in range(1, 6)]
# Ordinal weights of the preference rating words.
RATING_WEIGHTS = {"okay": 3, "good": 4, "great": 5, "amazing": 6}


def rating_weight(c: Column) -> Column:
    m = F.create_map(*[x for k, v in RATING_WEIGHTS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, c)


# ---------------------------------------------------------------- pages

def _page_rows(spark: SparkSession, base: str, kind: str) -> DataFrame:
    """Stored pages of ``kind`` that have html, with the columns that pick the latest fetch."""
    pages = load(spark, base, "artist_pages", "page_id", "artist_id", "kind", "fetched_at", "html")
    return pages.where((F.col("kind") == kind) & F.col("html").isNotNull()).drop("kind")


def _latest(fields: DataFrame, columns: list[str]) -> DataFrame:
    """Per artist, the fields of the latest fetch (ties: larger page_id), from the small extracted rows."""
    best = F.max_by(F.struct(*columns), F.struct("fetched_at", "page_id"))
    return fields.groupBy("artist_id").agg(best.alias("_b")).select("artist_id", *[f"_b.{c}" for c in columns])


def tag_rows(spark: SparkSession, base: str) -> DataFrame:
    """(artist_id, tag1..tag5) from each artist's latest tag page.

    Pages are parsed where they are scanned, carrying their artist and
    fetch time; the latest fetch is then chosen among the extracted rows,
    so the html column is read once and never shuffled.
    """
    ship_package(spark)
    tags = extract_tags(_page_rows(spark, base, "tags"), key=["page_id", "artist_id", "fetched_at"], n=5)
    return _latest(tags, TAGS)


@tidy
def artist_tags_extract(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Tag job: write the top-tags table (artist_id, tag1..tag5), replacing it, and return it."""
    path = out_dir or output_path(spark, "music", "top_tags")
    io.write_parquet(tag_rows(spark, base), path)
    return spark.read.parquet(path)


def artists_missing_tags(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue artists without any usable tag page: the list to fetch next."""
    have = (load(spark, base, "artist_pages", "artist_id", "kind", "html")
            .where((F.col("kind") == "tags") & F.col("html").isNotNull()).select("artist_id"))
    return load(spark, base, "artists", "artist_id", "name").distinct().join(have, "artist_id", "left_anti")


def artist_profile_extract(spark: SparkSession, base: str) -> DataFrame:
    """(artist_id, years_active, sim1..sim3) from each artist's latest profile page."""
    ship_package(spark)
    fields = extract_profiles(_page_rows(spark, base, "profile"), key=["page_id", "artist_id", "fetched_at"],
                              similar=3)
    return _latest(fields, ["years_active", "sim1", "sim2", "sim3"])


# ---------------------------------------------------------------- tag statistics

def distinct_plays(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "artist_plays").distinct()


def top_artists_by_plays(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The artists with the greatest total play weight, with names."""
    artists = load(spark, base, "artists", "artist_id", "name").distinct()
    totals = distinct_plays(spark, base).groupBy("artist_id").agg(F.sum("weight").alias("total_weight"))
    named = totals.join(artists, "artist_id")
    return top_k(named, [F.col("total_weight").desc(), F.col("artist_id").asc()], k).select(
        "rank", "artist_id", "name", "total_weight")


def pooled_tags(tags: DataFrame) -> DataFrame:
    return (tags.select("artist_id", F.explode(F.array(*TAGS)).alias("tag"))
                .where(F.col("tag").isNotNull()))


def tag_frequency(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The most frequent tags over the five tag columns pooled."""
    counts = pooled_tags(tag_rows(spark, base)).groupBy("tag").agg(F.count("*").alias("tag_count"))
    return top_k(counts, [F.col("tag_count").desc(), F.col("tag").asc()], k).select("rank", "tag", "tag_count")


def tag_text(tags: DataFrame) -> DataFrame:
    return tags.select("artist_id", join_with_blanks([F.col(t) for t in TAGS]).alias("text"))


def artist_tag_text(spark: SparkSession, base: str) -> DataFrame:
    """One text per artist joining its five tags; a missing tag is written as a space."""
    return tag_text(tag_rows(spark, base))


def genre_centroids(spark: SparkSession, base: str) -> DataFrame:
    """Element-wise mean genre vector of the artists sharing each first tag."""
    vecs = load(spark, base, "artists", "artist_id", "genre_vec").where(F.col("genre_vec").isNotNull())
    firsts = tag_rows(spark, base).where(F.col("tag1").isNotNull()).select("artist_id", F.col("tag1").alias("tag"))
    return group_centroids(vecs.join(firsts, "artist_id"), "tag", "genre_vec", "n_artists").select(
        "tag", "n_artists", "centroid")


def centroid_pca(spark: SparkSession, base: str) -> DataFrame:
    """Five principal-component scores of the per-tag genre centroids."""
    return pca_scores(cut_lineage(genre_centroids(spark, base), "genre_centroids"), "tag", "centroid", 5)


def artist_vectors(spark: SparkSession, base: str) -> DataFrame:
    return (load(spark, base, "artists", "artist_id", "genre_vec")
            .where(F.col("genre_vec").isNotNull()).dropDuplicates(["artist_id"]))


def artist_neighbors(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """For each artist with a vector, the five most cosine-similar other artists."""
    vecs = artist_vectors(spark, base)
    return top_k_similar(vecs, vecs, k, query_id="artist_id", cand_id="artist_id", vec="genre_vec")


def artist_neighbors_approx(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Approximate five nearest artists, linear in the catalogue size."""
    return approx_cosine_neighbors(artist_vectors(spark, base), k, id_col="artist_id", vec="genre_vec")


def artist_clusters(spark: SparkSession, base: str, k: int = 20, seed: int = 1) -> DataFrame:
    """The catalogue's artists split into ``k`` styles by genre vector, with each one's distance from its style's centre."""
    artists = load(spark, base, "artists", "artist_id", "name", "genre_vec").where("genre_vec is not null").dropDuplicates(["artist_id"])
    found = settled_clusters(artists, k, id_col="artist_id", vec="genre_vec", seed=seed)
    return artists.select("artist_id", "name").join(found, "artist_id")


# ---------------------------------------------------------------- new users

def distinct_preferences(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "preferences").distinct()


def resolved_choices(spark: SparkSession, base: str) -> DataFrame:
    """Preference rows of kind artist with their resolution status and artist id."""
    prefs = distinct_preferences(spark, base).where(F.col("kind") == "artist")
    return resolve_names(prefs, load(spark, base, "artists", "artist_id", "name"), "name", "artist_id")


def resolve_preference_names(spark: SparkSession, base: str) -> DataFrame:
    """Each new user's chosen names matched to the catalogue: ok, missing or ambiguous."""
    chosen = distinct_preferences(spark, base).where(F.col("kind") == "artist").select("user_id", "subject").distinct()
    names = resolve_names(chosen, load(spark, base, "artists", "artist_id", "name"), "name", "artist_id")
    return names.select("user_id", "subject", "status", "artist_id")


def artist_name_suggestions(spark: SparkSession, base: str, n: int = 3, distance: int = 2) -> DataFrame:
    """For each chosen name that no artist has, up to ``n`` artists with nearly the same spelling.

    Letter case and extra white space don't count. Suggestions differ by at most ``distance`` inserted, deleted or
    replaced characters.
    """
    chosen = resolve_preference_names(spark, base).where("status = 'missing'").select("subject").distinct()
    artists = load(spark, base, "artists", "artist_id", "name").dropDuplicates(["artist_id"])
    plain = lambda c: F.trim(F.regexp_replace(F.lower(c), "\\s+", " "))
    chosen, artists = [cut_lineage(df.withColumn("plain", plain(c)), "plain-names") for df, c in ((chosen, "subject"), (artists, "name"))]
    near = similar_texts(chosen.select("plain").distinct(), artists.select("plain").distinct(), "plain", distance)
    found = chosen.join(near, "plain").join(artists.withColumnRenamed("plain", "other"), "other")
    ranked = top_k_per_group(found, ["subject"], [F.col("distance").asc(), F.col("artist_id").asc()], n)
    return ranked.select("subject", "rank", "artist_id", "name", "distance")


def liked_artists(spark: SparkSession, base: str) -> DataFrame:
    return resolved_choices(spark, base).where(F.col("status") == "ok").select("user_id", "artist_id").distinct()


def preference_texts(spark: SparkSession, base: str, tags: DataFrame | None = None) -> DataFrame:
    """(user_id, text): rated genres repeated by rating, then the tags of the chosen artists.

    Each user's words are collected once as sortable pieces and flattened
    in order: genres by position, then tag1 of every liked artist, then
    tag2, and so on.
    """
    prefs = distinct_preferences(spark, base)
    genre = (prefs.where(F.col("kind") == "genre")
                  .withColumn("_w", rating_weight(F.col("rating")))
                  .where(F.col("_w").isNotNull())
                  .select("user_id", F.struct(F.lit(0).alias("part"), F.lit(0).alias("t"),
                                              F.col("position").alias("pos"), F.col("subject").alias("tie"),
                                              F.lit(0).cast("bigint").alias("aid"),
                                              F.array_repeat("subject", F.col("_w")).alias("words")).alias("piece")))
    tags = tags if tags is not None else tag_rows(spark, base)
    liked = resolved_choices(spark, base).where(F.col("status") == "ok")
    tagged = liked.join(tags, "artist_id")
    tag_pieces = tagged.select("user_id", F.explode(F.array(*[
        F.struct(F.lit(1).alias("part"), F.lit(i).alias("t"), F.col("position").alias("pos"),
                 F.col("subject").alias("tie"), F.col("artist_id").alias("aid"),
                 F.filter(F.array(F.col(t)), lambda x: x.isNotNull()).alias("words"))
        for i, t in enumerate(TAGS, start=1)])).alias("piece"))
    pieces = genre.unionByName(tag_pieces)
    words = (pieces.groupBy("user_id").agg(F.array_sort(F.collect_list("piece")).alias("_p"))
                   .select("user_id", F.flatten(F.transform("_p", lambda p: p["words"])).alias("_w")))
    return words.where(F.size("_w") > 0).select("user_id", F.array_join("_w", ", ").alias("text"))


def preference_text(spark: SparkSession, base: str) -> DataFrame:
    """Per new user, the preference sentence used for content scoring."""
    return preference_texts(spark, base)


def cold_start_recommend(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """Per new user, the most listened artists carrying any genre the user chose.

    Every artist in a user's answer is among the ``n`` best of at least one
    of the user's genres, so the ranking is computed once per genre and each
    user merges only those short lists: no user x catalogue product.
    """
    listeners = distinct_plays(spark, base).groupBy("artist_id").agg(F.count("*").alias("listeners"))
    carrying = pooled_tags(tag_rows(spark, base)).distinct()
    scored = (carrying.join(listeners, "artist_id", "left")
                      .withColumn("listeners", F.coalesce("listeners", F.lit(0)).cast("bigint")))
    per_genre = top_k_per_group(scored, ["tag"], [F.col("listeners").desc(), F.col("artist_id").asc()], n)
    wanted = (distinct_preferences(spark, base).where(F.col("kind") == "genre")
              .select("user_id", F.col("subject").alias("tag")).distinct())
    merged = wanted.join(per_genre.select("tag", "artist_id", "listeners"), "tag").select(
        "user_id", "artist_id", "listeners").distinct()
    return top_k_per_group(merged, ["user_id"], [F.col("listeners").desc(), F.col("artist_id").asc()], n).select(
        "user_id", "rank", "artist_id", "listeners")


def neighbor_vote_recommend(spark: SparkSession, base: str, per_seed: int = 20, n: int = 40) -> DataFrame:
    """Per new user, artists ranked by how many chosen artists list them among their nearest neighbours."""
    liked = liked_artists(spark, base)
    vecs = artist_vectors(spark, base)
    seeds = vecs.join(liked.select("artist_id").distinct(), "artist_id", "left_semi")
    near = top_k_similar(seeds, vecs, per_seed, query_id="artist_id", cand_id="artist_id", vec="genre_vec")
    votes = (liked.join(near.select("artist_id", "neighbor_id"), "artist_id")
                  .groupBy("user_id", F.col("neighbor_id").alias("candidate"))
                  .agg(F.count("*").alias("votes")))
    unchosen = votes.join(liked.select("user_id", F.col("artist_id").alias("candidate")),
                          ["user_id", "candidate"], "left_anti")
    ranked = top_k_per_group(unchosen, ["user_id"], [F.col("votes").desc(), F.col("candidate").asc()], n)
    return ranked.select("user_id", "rank", F.col("candidate").alias("artist_id"), "votes")


# ---------------------------------------------------------------- text embedding

def fit_text_encoder(texts: DataFrame, dim: int = 16):
    """An offline lexical sentence encoder: hashed term counts, IDF-weighted, unit length.

    It stands in for a pretrained sentence model, which can be supplied to
    :func:`embed_texts` instead. Its vectors can be compared with each other;
    :func:`fit_tag_encoder` places texts among the genre vectors.
    """
    tok = RegexTokenizer(inputCol="text", outputCol="_tok", pattern="[^\\p{L}\\p{N}]+", toLowercase=True)
    tf = HashingTF(inputCol="_tok", outputCol="_tf", numFeatures=dim)
    tokens = tf.transform(tok.transform(texts))
    idf = IDF(inputCol="_tf", outputCol="_idf").fit(tokens)

    def encode(df: DataFrame) -> DataFrame:
        v = idf.transform(tf.transform(tok.transform(df)))
        v = Normalizer(inputCol="_idf", outputCol="_unit", p=2.0).transform(v)
        return v.withColumn("embedding", vector_to_array("_unit")).drop("_tok", "_tf", "_idf", "_unit")

    return encode


def batch_text_encoder(make_predict, batch_size: int = 256):
    """Wrap a pretrained sentence model as an encoder for :func:`embed_texts`.

    ``make_predict`` is called once per Python worker and returns a function
    from a NumPy array of texts to a 2-D array of vectors (for example a
    loaded sentence-transformer's ``encode``). Texts reach it in Arrow
    batches of ``batch_size``, so the model is loaded once per worker and
    runs vectorised.
    """
    from pyspark.ml.functions import predict_batch_udf
    from pyspark.sql import types as T

    model = predict_batch_udf(make_predict, return_type=T.ArrayType(T.FloatType()), batch_size=batch_size)

    def encode(df: DataFrame) -> DataFrame:
        return df.withColumn("embedding", model("text").cast("array<double>"))

    return encode


def embed_texts(df: DataFrame, encoder) -> DataFrame:
    """Add an ``embedding`` column from a fitted encoder (a function of a DataFrame with ``text``)."""
    return encoder(df)


def embed_tag_text(spark: SparkSession, base: str) -> DataFrame:
    """(artist_id, embedding): one dense vector per artist tag text."""
    texts = cut_lineage(artist_tag_text(spark, base), "artist_tag_text")
    return embed_texts(texts, fit_text_encoder(texts)).select("artist_id", "embedding")


def _words(texts: DataFrame, *keep: str) -> DataFrame:
    """Each comma-separated tag of the texts, lower-cased and trimmed, with its number of uses."""
    tags = texts.select(*keep, F.explode(F.split(F.lower("text"), ",")).alias("tag")).withColumn("tag", F.trim("tag"))
    return tags.where("tag != ''").groupBy(*keep, "tag").agg(F.count("*").alias("uses"))


def fit_tag_encoder(texts: DataFrame, shrink: float = 3.0, keys: tuple[str, ...] = ()) -> DataFrame:
    """Learn where tags lie in the space of the genre vectors, from rows (artist_id, text, genre_vec).

    Returns a table (tag, vec): under the empty tag the mean genre vector,
    and for each tag how far its artists lie from that mean. A tag of few
    artists is drawn towards the mean, as if ``shrink`` average artists
    carried it too. With ``keys`` there is one such encoder per key. The table
    can be written and read back.
    """
    points = texts.select(*keys, "artist_id", F.posexplode(F.col("genre_vec").cast("array<double>")).alias("pos", "x"))
    mean = points.groupBy(*keys, "pos").agg(F.avg("x").alias("mean"))
    tagged = _words(texts, *keys, "artist_id").join(points, [*keys, "artist_id"])
    sums = tagged.groupBy(*keys, "tag", "pos").agg(F.sum("x").alias("sum"), F.count("*").alias("n"))
    away = sums.join(F.broadcast(mean), [*keys, "pos"]).select(  # one row per dimension and key
        *keys, "tag", "pos", ((F.col("sum") - F.col("n") * F.col("mean")) / (F.col("n") + shrink)).alias("x"))
    rows = away.unionByName(mean.select(*keys, F.lit("").alias("tag"), "pos", F.col("mean").alias("x")))
    return rows.groupBy(*keys, "tag").agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "x"))), lambda p: p["x"]).alias("vec"))


def encode_tags(texts: DataFrame, encoder: DataFrame, key: str, by: tuple[str, ...] = ()) -> DataFrame:
    """(key, text_vec): the mean genre vector moved by each tag of the text, as often as it is used. Unknown tags move nothing."""
    texts = texts.select(key, *by, "text")
    start = texts.select(key, *by, F.lit("").alias("tag"), F.lit(1).cast("long").alias("uses"))
    moves = _words(texts, key, *by).unionByName(start).join(encoder, [*by, "tag"])
    points = moves.select(key, "uses", F.posexplode("vec").alias("pos", "x")).groupBy(key, "pos").agg(F.sum(F.col("uses") * F.col("x")).alias("x"))
    return points.groupBy(key).agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "x"))), lambda p: p["x"]).alias("text_vec"))


def tagged_vectors(spark: SparkSession, base: str) -> DataFrame:
    """(artist_id, text, genre_vec) of the artists with a genre vector and at least one tag."""
    tags = tag_rows(spark, base).where(F.length(F.trim(F.concat_ws("", *TAGS))) > 0)
    return tag_text(tags).join(artist_vectors(spark, base), "artist_id")


def tag_text_encoder(spark: SparkSession, base: str, folds: int = 5, seed: int = 1, out_dir: str | None = None) -> DataFrame:
    """Encoder job: learn to place tag texts among the genre vectors, save the encoder, and test it on artists left out.

    Each artist's text is encoded by what the other folds teach, and compared
    with its own genre vector; without other folds it has no vector. The saved table, fitted on all artists, encodes
    any text by ``encode_tags``.
    """
    rows = cut_lineage(tagged_vectors(spark, base).withColumn("fold", hash_folds(["artist_id"], folds, seed) + 1), "tagged-vectors")
    io.write_parquet(fit_tag_encoder(rows), out_dir or output_path(spark, "music", "tag_encoder"))
    others = F.filter(F.sequence(F.lit(1), F.lit(folds)), lambda f: f != F.col("fold"))
    learnt = fit_tag_encoder(rows.withColumn("fold", F.explode(others)), keys=("fold",))
    texts = encode_tags(rows, learnt, "artist_id", by=("fold",))
    dot = F.aggregate(F.zip_with("text_vec", "genre_vec", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    lengths = vector_norm(F.col("text_vec")) * vector_norm(F.col("genre_vec"))
    return rows.join(texts, "artist_id", "left").select("artist_id", "fold", "text_vec", F.when(lengths > 0, dot / lengths).otherwise(0.0).alias("cosine"))


def content_vectors(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """New users (user_id, vec) by their preference texts, and artists (artist_id, vec), in the space of the genre vectors."""
    tags = cut_lineage(tag_rows(spark, base), "tag_rows")
    vecs = artist_vectors(spark, base)
    encoder = cut_lineage(fit_tag_encoder(tag_text(tags).join(vecs, "artist_id")), "tag-encoder")
    users = encode_tags(preference_texts(spark, base, tags), encoder, "user_id").withColumnRenamed("text_vec", "vec")
    return cut_lineage(users, "user-texts"), vecs.withColumnRenamed("genre_vec", "vec")


@tidy
def content_recommend(spark: SparkSession, base: str, n: int = 20, out_dir: str | None = None) -> DataFrame:
    """Content job: place each new user's preference text among the genre vectors and rank unchosen artists by dot product.

    The encoder is learnt from the artists' own tags and genre vectors. The
    result is written and returned.
    """
    users, vecs = content_vectors(spark, base)
    best = top_k_similar(users, vecs, n,
                         query_id="user_id", cand_id="artist_id", metric="dot", exclude_self=False,
                         exclude=liked_artists(spark, base), out_id="artist_id", score="score")
    path = out_dir or output_path(spark, "music", "content_recommendations")
    io.write_parquet(best, path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- collaborative

def min_support_filter(spark: SparkSession, base: str, threshold: int = 10) -> DataFrame:
    """Listening rows whose user and artist each have more than ``threshold`` rows."""
    return min_support(distinct_plays(spark, base), "user_id", "artist_id", threshold)


def interactions(spark: SparkSession, base: str, threshold: int = 10) -> DataFrame:
    """Support-filtered play weights plus new users' rated choices; largest value per pair."""
    plays = min_support_filter(spark, base, threshold).select(
        "user_id", "artist_id", F.col("weight").cast("double").alias("value"))
    chosen = (resolved_choices(spark, base).where(F.col("status") == "ok")
              .select("user_id", "artist_id", rating_weight(F.col("rating")).cast("double").alias("value"))
              .where(F.col("value").isNotNull()))
    return plays.unionByName(chosen).groupBy("user_id", "artist_id").agg(F.max("value").alias("value"))


def scale_rows(rows: DataFrame) -> DataFrame:
    """Per-user min-max scaling where an absent catalogue item counts as zero.

    The lower bound is 0 for users lacking any catalogue item, else their
    smallest value. User statistics are aggregated (one row per user) and
    joined back, so a very active user is combined map-side.
    """
    catalogue = rows.select(F.count_distinct("artist_id")).scalar()
    users = rows.groupBy("user_id").agg(F.max("value").alias("_hi"), F.min("value").alias("_mn"),
                                        F.count("*").alias("_n"))
    lo = F.when(F.col("_n") < catalogue, F.lit(0.0)).otherwise(F.col("_mn"))
    joined = rows.join(users, "user_id").withColumn("_lo", lo)
    return (joined.where(F.col("_hi") != F.col("_lo"))
                  .select("user_id", "artist_id",
                          ((F.col("value") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))).alias("scaled")))


def scale_interactions(spark: SparkSession, base: str) -> DataFrame:
    """Per-user min-max scaled play weights with new users' ratings appended."""
    return scale_rows(interactions(spark, base))


def factorization_cv(spark: SparkSession, base: str, folds: int = 5, seed: int = 1) -> DataFrame:
    """Five-fold RMSE and MAE of a factorisation model predicting scaled values.

    Folds come from a seeded hash of (user, artist), so they partition the
    rows independently of partitioning. The input is written once to the
    checkpoint folder and every fold reads it.
    """
    rows = cut_lineage(scale_interactions(spark, base).withColumn(
        "fold", hash_folds(["user_id", "artist_id"], folds, seed) + 1), "factorization_input")
    maps = int_id_maps(rows, ["user_id", "artist_id"])

    def fold_errors(f: int) -> DataFrame:
        pred = Factorization(rows.where(F.col("fold") != f), maps, seed).predict(rows.where(F.col("fold") == f))
        err = F.col("prediction") - F.col("scaled")
        return cut_lineage(pred.agg(F.lit(f).alias("fold"), F.count("*").alias("n_test"),
                                    F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae")),
                           f"factorization_fold_{f}")

    # The fold fits are independent; they run side by side.
    per_fold = cut_lineage(union_all(*run_concurrently([lambda f=f: fold_errors(f) for f in range(1, folds + 1)])), "factorization_folds")
    total = per_fold.agg(F.lit(0).alias("fold"), F.sum("n_test").alias("n_test"),
                         F.avg("rmse").alias("rmse"), F.avg("mae").alias("mae"))
    return per_fold.unionByName(total).select(F.col("fold").cast("int"), F.col("n_test").cast("bigint"),
                                              "rmse", "mae")


def collab_vectors(spark: SparkSession, base: str, seed: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """New users (user_id, vec) and artists (artist_id, vec) by a factorisation of all scaled rows, and what these users have heard."""
    rows = cut_lineage(scale_interactions(spark, base), "collab_input")
    model = Factorization(rows, int_id_maps(rows, ["user_id", "artist_id"]), seed)
    new_users = distinct_preferences(spark, base).select("user_id").distinct()
    seen = rows.join(new_users, "user_id", "left_semi").select("user_id", "artist_id")
    return cut_lineage(model.users.join(new_users, "user_id", "left_semi"), "user-factors"), cut_lineage(model.items, "artist-factors"), seen


@tidy
def collab_recommend(spark: SparkSession, base: str, n: int = 20, seed: int = 1,
                     out_dir: str | None = None) -> DataFrame:
    """Collaborative job: fit on all scaled rows, recommend unheard artists to each new user.

    Scores are the model's predictions, computed for the new users only. The
    recommendations table is written and returned.
    """
    users, items, seen = collab_vectors(spark, base, seed)
    best = top_k_similar(users, items, n, query_id="user_id", cand_id="artist_id",
                         metric="dot", exclude_self=False, exclude=seen, out_id="artist_id", score="score")
    names = load(spark, base, "artists", "artist_id", "name").dropDuplicates(["artist_id"])
    out = best.join(names, "artist_id", "left").select("user_id", "rank", "artist_id", "name", "score")
    path = out_dir or output_path(spark, "music", "collab_recommendations")
    io.write_parquet(out, path)
    return spark.read.parquet(path)


#: Ranks are damped by so many places when two rankings are combined.
DAMPING = 60


@tidy
def hybrid_recommend(spark: SparkSession, base: str, n: int = 20, seed: int = 1, out_dir: str | None = None) -> DataFrame:
    """Hybrid job: one list of ``n`` artists for each new user, from their places in the content and the collaborative ranking.

    An artist scores 1 / (DAMPING + rank) in each ranking that has it. So the
    first ``n`` of either ranking score 1 / (DAMPING + n) at least, and what is
    behind place DAMPING + 2 n in both can't reach that: only the artists before
    are looked at, and their exact places in the other ranking are counted.
    The recommendations table is written and returned.
    """
    liked = cut_lineage(liked_artists(spark, base), "liked-artists")
    names = load(spark, base, "artists", "artist_id", "name").dropDuplicates(["artist_id"])
    users, items, _ = collab_vectors(spark, base, seed)
    models = {"content_rank": content_vectors(spark, base), "collab_rank": (users, items.join(names, "artist_id", "left_semi"))}
    ids = {"query_id": "user_id", "cand_id": "artist_id"}
    first = [top_k_similar(*m, DAMPING + 2 * n, **ids, metric="dot", exclude_self=False, exclude=liked, out_id="artist_id").select("user_id", "artist_id") for m in models.values()]
    found = cut_lineage(union_all(*first).distinct(), "hybrid-candidates")
    ranked = found
    for rank, model in models.items():
        ranked = ranked.join(places_among(found, *model, **ids, exclude=liked, place=rank), ["user_id", "artist_id"], "left")
    score = sum(F.coalesce(1 / (DAMPING + F.col(rank)), F.lit(0.0)) for rank in models)
    best = top_k_per_group(ranked.withColumn("score", score), ["user_id"], [F.col("score").desc(), F.col("artist_id").asc()], n)
    path = out_dir or output_path(spark, "music", "hybrid_recommendations")
    io.write_parquet(best.join(names, "artist_id").select("user_id", "rank", "artist_id", "name", "score", *models), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- held-out plays

def hide_favourites(plays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(hidden, known): each user's most played artist, ties to the smaller id, and all others. Users with one artist are left out."""
    rows = plays.groupBy("user_id", "artist_id").agg(F.max("weight").alias("weight"))
    favourites = rows.groupBy("user_id").agg(F.max_by("artist_id", F.struct("weight", -F.col("artist_id"))).alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    marked = cut_lineage(rows.join(favourites.drop("_n"), "user_id"), "held-out-plays")
    return marked.where("artist_id = _first").select("user_id", "artist_id"), marked.where("artist_id != _first").drop("_first")


def popular_places(hidden: DataFrame, known: DataFrame) -> DataFrame:
    """The place of each hidden artist among those that its user doesn't know, by number of known rows, ties to the smaller id."""
    counts = known.groupBy("artist_id").agg(F.count("*").alias("_n")).withColumn("_all", F.lit(0))
    order = cut_lineage(positions(counts, ["_all"], [F.col("_n").desc(), F.col("artist_id").asc()], "_at").select("artist_id", "_at"), "popularity")
    wanted = hidden.join(order, "artist_id").select("user_id", "artist_id", F.col("_at").alias("_mine"))
    before = known.join(order, "artist_id").join(wanted.select("user_id", "_mine"), "user_id").where("_at < _mine").groupBy("user_id").agg(F.count("*").alias("_own"))
    return wanted.join(before, "user_id", "left").select("user_id", "artist_id", (F.col("_mine") - F.coalesce("_own", F.lit(0))).alias("place"))


def with_last(vecs: DataFrame, vec: Column, size: int) -> DataFrame:
    """``vecs`` with a last number in ``vec`` that puts those without a vector behind all others when asked by ``asks_last``."""
    return vecs.withColumn("vec", F.when(vec.isNull(), F.concat(F.array_repeat(F.lit(0.0), size), F.array(F.lit(-1.0)))).otherwise(F.concat(vec, F.array(F.lit(0.0)))))


def asks_last(vec: Column, size: int) -> Column:
    """A query for the vectors of ``with_last``: its last number exceeds any score of the others."""
    return F.concat(F.coalesce(vec, F.array_repeat(F.lit(0.0), size)), F.array(F.lit(1e6)))


def recommender_holdout(spark: SparkSession, base: str, n: int = 20, seed: int = 1) -> DataFrame:
    """Evaluation job: hide each listener's most played artist, and count how often each recommender has it among its first ``n``.

    ``popular`` ranks artists by their known rows, ``content`` by the cosine of their genre vector with the mean direction
    of the user's known artists (those without a vector come last), ``collaborative`` by a factorisation of the known rows.
    Only the place of the hidden artist is computed, by counting the artists before it.
    """
    hidden, known = hide_favourites(min_support_filter(spark, base))
    items, users = known.select("artist_id").distinct(), known.select("user_id").distinct()
    ids = {"query_id": "user_id", "cand_id": "artist_id", "exclude": known}

    size = load(spark, base, "artists", "genre_vec").agg(F.max(F.size("genre_vec"))).first()[0] or 0
    norm = vector_norm(F.col("genre_vec"))
    units = artist_vectors(spark, base).where(norm > 0).select("artist_id", F.transform("genre_vec", lambda x: x / norm).alias("unit"))
    tastes = group_centroids(known.join(units, "artist_id"), "user_id", "unit").withColumnRenamed("centroid", "taste")
    content = places_among(hidden, users.join(tastes, "user_id", "left").select("user_id", asks_last(F.col("taste"), size).alias("vec")),
                           with_last(items.join(units, "artist_id", "left"), F.col("unit"), size), **ids)

    rows = cut_lineage(scale_rows(known.withColumn("value", F.col("weight").cast("double"))), "known-plays")
    model = Factorization(rows, int_id_maps(rows, ["user_id", "artist_id"]), seed)
    size = model.items.agg(F.max(F.size("vec"))).first()[0] or 0
    factors = lambda df, key, table: df.join(table.withColumnRenamed("vec", "factors"), key, "left")
    collaborative = places_among(hidden, factors(users, "user_id", model.users).select("user_id", asks_last(F.col("factors"), size).alias("vec")),
                                 with_last(factors(items, "artist_id", model.items), F.col("factors"), size), **ids)

    methods = {"popular": popular_places(hidden, known), "content": content, "collaborative": collaborative}
    hits = union_all(*[p.agg(F.lit(m).alias("method"), F.count_if(F.col("place") <= n).alias("hits")) for m, p in methods.items()])
    total = hidden.select(F.count("*")).scalar()
    return hits.select("method", total.alias("users"), "hits", F.try_divide(F.col("hits"), total).alias("hit_rate"))
