import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.operators import relational
from strata.operators.relational import drop_copies, min_support, positions, resolve_names, top_k_per_group


def test_positions_split_a_hot_key_over_partitions(spark):
    rnd = random.Random(4)
    rows = [("hot", rnd.randint(0, 500), i) for i in range(3000)] + [("cold", rnd.randint(0, 50), i) for i in range(40)]
    df = spark.createDataFrame(rows, "k string, t int, i int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = positions(df, ["k"], [F.col("t"), F.col("i")]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want = {}
    for k in ("hot", "cold"):
        ordered = sorted((t, i) for kk, t, i in rows if kk == k)
        for pos, (t, i) in enumerate(ordered, start=1):
            want[(k, t, i)] = pos
    assert {(r.k, r.t, r.i): r.position for r in got} == want


def test_drop_copies_and_support(spark):
    df = spark.createDataFrame([(1, 1, 5), (1, 1, 5), (1, 2, 5), (2, 1, 7)], "u long, a long, w long")
    assert sorted(map(tuple, drop_copies(df).collect())) == [(1, 1, 5), (1, 2, 5), (2, 1, 7)]
    assert sorted(map(tuple, drop_copies(df, ["u", "a"]).collect())) == [(1, 1, 5), (1, 2, 5), (2, 1, 7)]
    kept = min_support(drop_copies(df), "u", "a", threshold=1).collect()
    assert sorted(map(tuple, kept)) == [(1, 1, 5)]


def test_tasks_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 100)
    rows = [("ab"[i % 2], i // 2, i) for i in range(2000)]
    df = spark.createDataFrame(rows + rows[:500], "k string, t int, i int")
    for kept in (drop_copies(df), drop_copies(df, ["k", "t"]), drop_copies(df, ["k", "t"], near=F.floor(F.col("t") / 3))):
        assert kept.columns == df.columns and sorted(map(tuple, kept.collect())) == sorted(rows)
        assert kept.rdd.getNumPartitions() == 25
    placed = positions(drop_copies(df), ["k"], [F.col("t").desc()], tasks=relational.task_count(df)).collect()
    assert len(placed) == 2000 and all(r.position == 1000 - r.t for r in placed)


def test_resolve_names_and_group_top_k(spark):
    catalog = spark.createDataFrame([(1, "A"), (2, "B"), (3, "B")], "artist_id long, name string")
    chosen = spark.createDataFrame([(9, "A"), (9, "B"), (9, "a")], "user_id long, subject string")
    got = {r.subject: (r.status, r.artist_id) for r in resolve_names(chosen, catalog, "name", "artist_id").collect()}
    assert got == {"A": ("ok", 1), "B": ("ambiguous", None), "a": ("missing", None)}
    scores = spark.createDataFrame([(1, 10, 0.5), (1, 11, 0.5), (1, 12, 0.9), (2, 10, 0.1)], "u long, a long, s double")
    top = top_k_per_group(scores, ["u"], [F.col("s").desc(), F.col("a").asc()], 2).collect()
    assert sorted((r.u, r.rank, r.a) for r in top) == [(1, 1, 12), (1, 2, 10), (2, 1, 10)]


def test_exact_ranks_match_numpy(spark):
    from strata.operators.profile import exact_ranks
    rng = np.random.default_rng(2)
    rows = [(None if k == 2 else str(k), float(v)) for k, n in ((0, 1), (1, 400), (2, 7)) for v in rng.integers(-20, 20, n)] + [("1", None)]
    df = spark.createDataFrame(rows, "k string, value double").repartition(5)
    got = {r.k: r for r in exact_ranks(df, ["k"], [0.0, 0.25, 0.5, 0.9]).collect()}
    for k in ("0", "1", None):
        values = np.array([v for key, v in rows if key == k and v is not None])
        assert got[k].quantiles == pytest.approx(np.quantile(values, [0.0, 0.25, 0.5, 0.9]))
        found, times = np.unique(values, return_counts=True)
        assert got[k].mode == found[times.argmax()]
