"""Wear sessions, signal periods and the cohort classifier of the sensor jobs, against brute force."""

import collections
import datetime as dt

import numpy as np
import pytest

from strata.operators.timeseries import autocorrelation, repeat_after, sessions
from strata.plans import sensors
from tests.conftest import odd_dir, sf_dir
from pyspark.sql import functions as F


def test_sessions_end_after_too_long_a_pause(spark):
    # Made-up wear times: pauses around the limit of 600 seconds, overlapping recordings, fractions of seconds.
    rng, start, rows = np.random.default_rng(7), dt.datetime(2014, 10, 1, 9, 59, 58), []
    for subject in "abc":
        at = 0.0
        for _ in range(300):
            at += float(rng.choice([0.25, 1, 1, 5, 599.5, 600, 600.001, 601, 4000]))
            rows += [(subject, start + dt.timedelta(seconds=at), r) for r in rng.choice(["r1", "r2", "r3"], rng.integers(1, 3))]
    rows.append(("a", None, "r4"))
    df = spark.createDataFrame(rows, "subject string, ts timestamp_ntz, rec string").repartition(3)
    want = []
    for subject in "abc":
        mine, groups = sorted({(t, r) for s, t, r in rows if s == subject and t}), []
        for t, r in mine:
            if not groups or t - groups[-1][-1][0] > dt.timedelta(seconds=600):
                groups.append([])
            groups[-1].append((t, r))
        want += [(subject, n, g[0][0], g[-1][0], len({r for _, r in g}), len({t.replace(microsecond=0) for t, _ in g})) for n, g in enumerate(groups, 1)]
    assert sorted(tuple(r) for r in sessions(df, ["subject"], "ts", "rec", 600).collect()) == want


def test_periods_match_direct_sums(spark):
    # Made-up signals: a noisy wave, noise alone, a constant one, and one of two rows.
    rng = np.random.default_rng(8)
    series = {"wave": np.sin(np.arange(3000) * 2 * np.pi / 37) * 5 + rng.normal(0, 1, 3000) + 100, "noise": rng.normal(0, 1, 700), "flat": np.full(90, 0.1), "two": np.array([1.0, 2.0])}
    df = spark.createDataFrame([(k, i + 1, float(v)) for k, x in series.items() for i, v in enumerate(x)], "rec string, i int, x double")
    found = autocorrelation(df, ["rec"], "i", "x", 101, block_rows=250)
    r = collections.defaultdict(dict)
    for row in found.collect():
        r[row.rec][row.lag] = row.r
    best = {row.rec: (row.lag, row.r) for row in repeat_after(found, ["rec"], F.when(F.col("rec") == "two", 1).otherwise(100)).collect()}
    for name, x in series.items():
        x = x - x.mean()
        want = [float(np.dot(x[:len(x) - k], x[k:])) / float(x @ x) if k < len(x) else 0.0 for k in range(102)] if name != "flat" else [None] * 102
        assert [r[name][k] for k in range(102)] == [w if w is None else pytest.approx(w, abs=2e-9) for w in want]
        peaks = [k for k in range(1, 101) if want[k] is not None and want[k] > 0 and want[k] >= want[k - 1] and want[k] >= want[k + 1]]
        top = [k for k in peaks if want[k] >= 0.8 * max(want[p] for p in peaks)]
        assert best.get(name) == ((top[0], pytest.approx(want[top[0]], abs=2e-9)) if top else None)
    assert best["wave"][0] == 37


@pytest.mark.parametrize("base", [sf_dir("0.01"), odd_dir()], ids=["sf0.01", "odd"])
def test_signal_periods_cover_all_signals(spark, base):
    rows = sensors.signal_period(spark, base).collect()
    keys = sensors.wave_samples(spark, base).where("breathing is not null or ecg is not null").select(*sensors.REC, "channel").distinct()
    assert len(rows) == keys.count() and len({tuple(r[:4]) for r in rows}) == len(rows)
    assert all(r.period_rows is None or r.per_minute == pytest.approx(60 * sensors.RATES[r.channel] / r.period_rows) for r in rows)


def test_no_model_saw_its_test_subjects(spark, tmp_path):
    base = sf_dir("0.1")
    rows = sensors.sensor_cohort_classifier(spark, base, out_dir=str(tmp_path / "out")).collect()
    folds = collections.defaultdict(set)
    for r in rows:
        folds[r.cohort, r.subject].add(r.fold)
        assert r.actual == (r.cohort == "diabetes_subset") and r.predicted == (r.probability >= 0.5) and 0 <= r.probability <= 1
    assert all(len(f) == 1 for f in folds.values())
    for cohort in {c for c, _ in folds}:
        counts = collections.Counter(next(iter(f)) for (c, _), f in folds.items() if c == cohort)
        assert max(counts.values()) - min(counts.get(n, 0) for n in range(1, 6)) <= 1
    accuracy = {r.fold: r.accuracy for r in spark.read.parquet(str(tmp_path / "out" / "accuracy")).collect()}
    assert accuracy[0] == pytest.approx(np.mean([r.actual == r.predicted for r in rows])) and set(accuracy) == {0} | {r.fold for r in rows}
    assert {tuple(r[:3]) for r in rows} == {tuple(r) for r in sensors.after_warmup(spark, base, ["hr"]).select(*sensors.REC).distinct().collect()}
