import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from strata.plans import music, music_sql
from tests.conftest import odd_dir, sf_dir
from tests.oracle import assert_matches, duck

CASES = [
    (music.artists_missing_tags, music_sql.ARTISTS_MISSING_TAGS_SQL),
    (music.top_artists_by_plays, music_sql.TOP_ARTISTS_BY_PLAYS_SQL),
    (music.resolve_preference_names, music_sql.RESOLVE_PREFERENCE_NAMES_SQL),
    (music.min_support_filter, music_sql.MIN_SUPPORT_FILTER_SQL),
    (music.scale_interactions, music_sql.SCALE_INTERACTIONS_SQL),
    (music.artist_neighbors, music_sql.ARTIST_NEIGHBORS_SQL),
]


@pytest.mark.parametrize("base", [sf_dir("0.01"), odd_dir()], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, base, query, sql):
    assert_matches(query(spark, base), duck(base), sql)


def _brute(ids, mat, k):
    out = {}
    norms = np.linalg.norm(mat, axis=1)
    for i, a in enumerate(ids):
        if norms[i] == 0:
            continue
        sims = [((mat[i] @ mat[j]) / (norms[i] * norms[j]), b) for j, b in enumerate(ids) if b != a and norms[j] > 0]
        out[a] = [b for _, b in sorted(sims, key=lambda t: (-t[0], t[1]))[:k]]
    return out


def test_preference_text_order(spark):
    rows = {r.user_id: r.text for r in music.preference_text(spark, odd_dir()).collect()}
    assert all(t and not t.startswith(", ") for t in rows.values())


def test_factorization_laws(spark):
    folds = {r.fold: r for r in music.factorization_cv(spark, sf_dir("0.01")).collect()}
    n = music.scale_interactions(spark, sf_dir("0.01")).count()
    assert sum(folds[f].n_test for f in range(1, 6)) == n == folds[0].n_test
    for f in folds.values():
        assert 0 <= f.mae <= f.rmse


def test_factorization_beats_the_mean(spark):
    rows = music.scale_interactions(spark, sf_dir("0.1"))
    spread = rows.agg(F.stddev_pop("scaled")).first()[0]
    assert [r.rmse for r in music.factorization_cv(spark, sf_dir("0.1")).collect() if r.fold == 0][0] < spread


def test_tag_encoder_places_texts_near_their_artists(spark):
    base = sf_dir("0.1")
    rows = music.tag_text_encoder(spark, base).collect()
    vecs = {r.artist_id: np.array(r.genre_vec, float) for r in music.tagged_vectors(spark, base).collect()}
    assert sorted(r.artist_id for r in rows) == sorted(vecs) and {r.fold for r in rows} == {1, 2, 3, 4, 5}
    places, plain = [], []
    for r in rows:
        own, text = vecs[r.artist_id], np.array(r.text_vec)
        assert r.cosine == pytest.approx(own @ text / (np.linalg.norm(own) * np.linalg.norm(text)))
        scores = [v @ text for v in vecs.values()]
        places.append(np.mean(np.array(scores) < own @ text))
        mean = np.mean([vecs[o.artist_id] for o in rows if o.fold != r.fold], axis=0)
        plain.append(own @ mean / (np.linalg.norm(own) * np.linalg.norm(mean)))
    assert np.mean(places) > 0.7  # 0.5 is chance
    assert np.mean([r.cosine for r in rows]) > np.mean(plain) + 0.1


def test_saved_tag_encoder_takes_any_text(spark):
    known = spark.createDataFrame([(1, "Rock,  pop", [1.0, 0.0]), (2, "jazz", [0.0, 1.0])], "artist_id bigint, text string, genre_vec array<float>")
    texts = spark.createDataFrame([(1, " ROCK "), (2, "rock"), (3, "unheard of"), (4, ""), (5, "rock, rock")], "user_id bigint, text string")
    got = {r.user_id: r.text_vec for r in music.encode_tags(texts, music.fit_tag_encoder(known, shrink=1.0), "user_id").collect()}
    assert got == {1: [0.75, 0.25], 2: [0.75, 0.25], 3: [0.5, 0.5], 4: [0.5, 0.5], 5: [1.0, 0.0]}


def test_content_recommend_leaves_chosen_artists_out(spark):
    base = sf_dir("0.1")
    recs = music.content_recommend(spark, base)
    assert recs.count() == 20 * music.preference_text(spark, base).count()
    assert recs.join(music.liked_artists(spark, base), ["user_id", "artist_id"]).count() == 0


def test_collab_excludes_heard(spark):
    recs = music.collab_recommend(spark, sf_dir("0.01"))
    rows = music.scale_interactions(spark, sf_dir("0.01"))
    assert recs.join(rows, ["user_id", "artist_id"]).count() == 0
    prev = {}
    for r in sorted(recs.collect(), key=lambda r: (r.user_id, r.rank)):
        assert r.score <= prev.get(r.user_id, float("inf")) + 1e-12
        prev[r.user_id] = r.score


def test_batch_encoder_runs_model_per_batch(spark):
    import numpy as np

    def make_predict():
        # A stand-in model for the test: text length and vowel count.
        def predict(texts):
            return np.array([[len(t), sum(ch in "aeiou" for ch in t)] for t in texts], dtype=np.float32)
        return predict

    df = spark.createDataFrame([(1, "rock, pop"), (2, "jazz")], "artist_id bigint, text string")
    got = {r.artist_id: r.embedding for r in music.embed_texts(df, music.batch_text_encoder(make_predict)).collect()}
    assert got == {1: [9.0, 2.0], 2: [4.0, 1.0]}


@pytest.mark.parametrize("base", [sf_dir("0.1"), odd_dir()], ids=["sf0.1", "odd"])
def test_latest_page_fields_match_brute_force(spark, base):
    import pyarrow.parquet as pq
    from strata.operators.extract import profile_fields, tag_list
    pages = pq.read_table(f"{base}/artist_pages.parquet").to_pylist()
    want_tags, want_prof = {}, {}
    for kind, want in (("tags", want_tags), ("profile", want_prof)):
        best = {}
        for p in pages:
            if p["kind"] == kind and p["html"] is not None:
                key = (p["fetched_at"], p["page_id"])
                if p["artist_id"] not in best or key > best[p["artist_id"]][0]:
                    best[p["artist_id"]] = (key, p["html"])
        for aid, (_, html) in best.items():
            if kind == "tags":
                tags = tag_list(html, 5)
                want[aid] = tuple(tags + [None] * (5 - len(tags)))
            else:
                want[aid] = profile_fields(html, 3)
    got_tags = {r.artist_id: tuple(r)[1:] for r in music.tag_rows(spark, base).collect()}
    got_prof = {r.artist_id: tuple(r)[1:] for r in music.artist_profile_extract(spark, base).collect()}
    assert got_tags == want_tags
    assert got_prof == want_prof


def test_tag_queries_match_brute_force(spark):
    import pyarrow.parquet as pq
    base = sf_dir("0.1")
    tags = {r.artist_id: [r.tag1, r.tag2, r.tag3, r.tag4, r.tag5] for r in music.tag_rows(spark, base).collect()}
    # tag frequency and tag text
    counts = {}
    for ts in tags.values():
        for t in ts:
            if t is not None:
                counts[t] = counts.get(t, 0) + 1
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:20]
    got = [(r.tag, r.tag_count) for r in sorted(music.tag_frequency(spark, base).collect(), key=lambda r: r.rank)]
    assert got == top
    texts = {r.artist_id: r.text for r in music.artist_tag_text(spark, base).collect()}
    assert texts == {a: ", ".join(t if t is not None else " " for t in ts) for a, ts in tags.items()}
    # centroids of first tags
    artists = pq.read_table(f"{base}/artists.parquet").to_pylist()
    groups = {}
    for a in artists:
        ts = tags.get(a["artist_id"])
        if a["genre_vec"] is not None and ts and ts[0] is not None:
            groups.setdefault(ts[0], []).append(np.array(a["genre_vec"], dtype=np.float64))
    cents = {r.tag: r for r in music.genre_centroids(spark, base).collect()}
    assert set(cents) == set(groups)
    for t, vs in groups.items():
        assert cents[t].n_artists == len(vs)
        assert np.allclose(cents[t].centroid, np.mean(vs, axis=0), atol=1e-9)
    # cold start: artists carrying a chosen genre, by distinct play rows
    plays = {tuple(sorted(p.items())) for p in pq.read_table(f"{base}/artist_plays.parquet").to_pylist()}
    listeners = {}
    for p in plays:
        d = dict(p)
        listeners[d["artist_id"]] = listeners.get(d["artist_id"], 0) + 1
    prefs = {tuple(sorted(p.items())) for p in pq.read_table(f"{base}/preferences.parquet").to_pylist()}
    wanted = {}
    for p in prefs:
        d = dict(p)
        if d["kind"] == "genre":
            wanted.setdefault(d["user_id"], set()).add(d["subject"])
    got = {}
    for r in music.cold_start_recommend(spark, base).collect():
        got.setdefault(r.user_id, []).append((r.rank, r.artist_id, r.listeners))
    for u, genres in wanted.items():
        cands = [(listeners.get(a, 0), a) for a, ts in tags.items() if any(t in genres for t in ts if t is not None)]
        best = sorted(cands, key=lambda x: (-x[0], x[1]))[:20]
        assert sorted(got.get(u, [])) == [(i + 1, a, n) for i, (n, a) in enumerate(best)]


def _prefs_and_names(base):
    import pyarrow.parquet as pq
    prefs = [dict(p) for p in {tuple(sorted(p.items())) for p in pq.read_table(f"{base}/preferences.parquet").to_pylist()}]
    artists = pq.read_table(f"{base}/artists.parquet").to_pylist()
    by_name = {}
    for a in artists:
        by_name.setdefault(a["name"], []).append(a["artist_id"])
    resolved = {n: ids[0] for n, ids in by_name.items() if len(ids) == 1}
    return prefs, artists, resolved


def test_preference_text_matches_brute_force(spark):
    base = sf_dir("0.1")
    prefs, _, resolved = _prefs_and_names(base)
    tags = {r.artist_id: [r.tag1, r.tag2, r.tag3, r.tag4, r.tag5] for r in music.tag_rows(spark, base).collect()}
    weights = {"okay": 3, "good": 4, "great": 5, "amazing": 6}
    want = {}
    for u in {p["user_id"] for p in prefs}:
        mine = [p for p in prefs if p["user_id"] == u]
        words = []
        for p in sorted((p for p in mine if p["kind"] == "genre" and p["rating"] in weights),
                        key=lambda p: (p["position"], p["subject"].encode())):
            words += [p["subject"]] * weights[p["rating"]]
        liked = sorted(((p["position"], p["subject"].encode(), resolved[p["subject"]]) for p in mine
                        if p["kind"] == "artist" and p["subject"] in resolved))
        for i in range(5):
            words += [tags[a][i] for _, _, a in liked if a in tags and tags[a][i] is not None]
        if words:
            want[u] = ", ".join(words)
    assert {r.user_id: r.text for r in music.preference_text(spark, base).collect()} == want


def test_neighbor_vote_matches_brute_force(spark):
    base = sf_dir("0.1")
    prefs, artists, resolved = _prefs_and_names(base)
    vecs = {}
    for a in artists:
        if a["genre_vec"] is not None and a["artist_id"] not in vecs:
            v = np.array(a["genre_vec"], dtype=np.float64)
            if np.linalg.norm(v) > 0:
                vecs[a["artist_id"]] = v
    ids = sorted(vecs)

    def nearest(a, n=20):
        sims = [((vecs[a] @ vecs[b]) / (np.linalg.norm(vecs[a]) * np.linalg.norm(vecs[b])), b) for b in ids if b != a]
        return [b for _, b in sorted(sims, key=lambda t: (-t[0], t[1]))[:n]]

    got = {}
    for r in music.neighbor_vote_recommend(spark, base).collect():
        got.setdefault(r.user_id, []).append((r.rank, r.artist_id, r.votes))
    for u in {p["user_id"] for p in prefs}:
        liked = {resolved[p["subject"]] for p in prefs if p["user_id"] == u and p["kind"] == "artist"
                 and p["subject"] in resolved}
        votes = {}
        for a in liked:
            if a in vecs:
                for b in nearest(a):
                    votes[b] = votes.get(b, 0) + 1
        best = sorted(((v, b) for b, v in votes.items() if b not in liked), key=lambda t: (-t[0], t[1]))[:40]
        assert sorted(got.get(u, [])) == [(i + 1, b, v) for i, (v, b) in enumerate(best)]
