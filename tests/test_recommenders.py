"""The combined recommender, the comparison on held-out plays and name suggestions, against brute force."""

import numpy as np
import pytest

from strata.operators.relational import similar_texts
from strata.plans import music
from tests.conftest import odd_dir, sf_dir
from tests.oracle import duck


def ranking(vectors, others, left_out):
    """user -> {artist: place} over all artists, as one full ranking each."""
    places = {}
    artists = [(r.artist_id, r.vec) for r in others.collect()]
    for r in vectors.collect():
        scored = sorted((-round(float(np.dot(r.vec, v)), 9), a) for a, v in artists if (r.user_id, a) not in left_out)
        places[r.user_id] = {a: n + 1 for n, (_, a) in enumerate(scored)}
    return places


@pytest.mark.parametrize("base", [sf_dir("0.1"), odd_dir()], ids=["sf0.1", "odd"])
def test_hybrid_equals_merged_full_rankings(spark, base, monkeypatch, tmp_path):
    content, collab = music.content_vectors(spark, base), music.collab_vectors(spark, base, 1)
    monkeypatch.setattr(music, "content_vectors", lambda *_: content)
    monkeypatch.setattr(music, "collab_vectors", lambda *_: collab)
    names = {r.artist_id: r.name for r in spark.read.parquet(f"{base}/artists.parquet").collect()}
    liked = {tuple(r) for r in music.liked_artists(spark, base).collect()}
    ranks = ranking(*content, liked), ranking(collab[0], collab[1].where(collab[1].artist_id.isin(list(names))), liked)
    want = []
    for user in set(ranks[0]) | set(ranks[1]):
        mine = [r.get(user, {}) for r in ranks]
        scores = {a: sum(1 / (60 + m[a]) for m in mine if a in m) for a in set(mine[0]) | set(mine[1])}
        for n, a in enumerate(sorted(scores, key=lambda a: (-scores[a], a))[:20]):
            want.append((user, n + 1, a, names[a], pytest.approx(scores[a]), mine[0].get(a), mine[1].get(a)))
    assert sorted(tuple(r) for r in music.hybrid_recommend(spark, base, out_dir=str(tmp_path / "out")).collect()) == sorted(want, key=lambda r: r[:2])


def test_holdout_matches_brute_force(spark):
    base = sf_dir("0.1")
    found = {r.method: r for r in music.recommender_holdout(spark, base).collect()}
    rows = {}
    for user, artist, weight in duck(base).execute("""
            WITH p AS (SELECT DISTINCT * FROM artist_plays)
            SELECT user_id, artist_id, max(weight) FROM p
            WHERE user_id IN (SELECT user_id FROM p GROUP BY 1 HAVING count(*) > 10) AND artist_id IN (SELECT artist_id FROM p GROUP BY 1 HAVING count(*) > 10)
            GROUP BY 1, 2""").fetchall():
        rows.setdefault(user, []).append((-weight, artist))
    hidden = {u: min(r)[1] for u, r in rows.items() if len(r) > 1}
    known = {u: {a for _, a in rows[u]} - {h} for u, h in hidden.items()}
    counts = {}
    for artist in (a for mine in known.values() for a in mine):
        counts[artist] = counts.get(artist, 0) + 1
    vecs = {r.artist_id: np.array(r.genre_vec, float) for r in music.artist_vectors(spark, base).collect()}
    units = {a: v / np.linalg.norm(v) for a, v in vecs.items() if np.linalg.norm(v) > 0}

    def hits(score):
        return sum(hidden[u] in sorted(set(counts) - known[u], key=lambda a: (-score(u, a), a))[:20] for u in hidden)

    tastes = {u: np.mean([units[a] for a in mine if a in units] or [np.zeros(16)], axis=0) for u, mine in known.items()}
    assert found["popular"].users == found["collaborative"].users == len(hidden)
    assert found["popular"].hits == hits(lambda u, a: counts[a])
    assert found["content"].hits == hits(lambda u, a: round(float(tastes[u] @ units[a]), 9) if a in units else -9)
    assert 0 <= found["collaborative"].hits <= len(hidden) and found["popular"].hit_rate == found["popular"].hits / len(hidden)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_similar_texts_match_brute_force(spark):
    rng = np.random.default_rng(6)
    words = ["", "a", "é", "ab", *{"".join(rng.choice(list("abé"), rng.integers(1, 9))) for _ in range(150)}]
    asked, known = words[::2], words[1::3] + words[:3]
    found = similar_texts(*[spark.createDataFrame([(w,) for w in x], "w string") for x in (asked, known)], "w", 2)
    assert {tuple(r) for r in found.collect()} == {(a, b, edits(a, b)) for a in asked for b in known if edits(a, b) <= 2}


@pytest.mark.parametrize("base", [sf_dir("0.1"), odd_dir()], ids=["sf0.1", "odd"])
def test_suggestions_are_the_nearest_names(spark, base):
    plain = lambda s: " ".join(s.lower().split())
    artists = {r.artist_id: r.name for r in spark.read.parquet(f"{base}/artists.parquet").collect()}
    missing = {r.subject for r in music.resolve_preference_names(spark, base).where("status = 'missing'").collect()}
    want = []
    for subject in missing:
        near = sorted((edits(plain(subject), plain(name)), a) for a, name in artists.items() if abs(len(plain(subject)) - len(plain(name))) < 3)
        want += [(subject, n + 1, a, artists[a], d) for n, (d, a) in enumerate([x for x in near if x[0] <= 2][:3])]
    assert sorted(tuple(r) for r in music.artist_name_suggestions(spark, base).collect()) == sorted(want)
