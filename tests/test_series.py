import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from strata.operators import profile
from strata.operators.timeseries import carry_forward, fill_gaps, resample
from strata.operators.windows import rolling_mean, rolling_std


def test_resample_matches_pandas_with_gaps(spark):
    # A made-up reading series for the test.
    base = dt.datetime(2014, 10, 1, 8, 0, 0)
    offsets = [0, 10, 50, 130, 135, 400, 401, 402]  # seconds; minutes 3, 4 and 5 are empty
    values = [1.0, 3.0, None, 8.0, 2.0, 5.0, 6.0, 7.0]
    rows = [("r1", base + dt.timedelta(seconds=o), v) for o, v in zip(offsets, values)]
    df = spark.createDataFrame(rows, "rec string, ts timestamp_ntz, x double")
    got = resample(df, ["rec"], "ts", "1 minute", {"x_mean": F.avg("x")}).orderBy("bucket_start").collect()
    want = pd.Series([v if v is not None else np.nan for v in values],
                     index=[base + dt.timedelta(seconds=o) for o in offsets]).resample("1min").mean()
    assert [r.bucket_start for r in got] == list(want.index.to_pydatetime())
    assert [r.x_mean for r in got] == [None if np.isnan(v) else v for v in want.values]


def test_segments_change_nothing(spark):
    # Made-up series with gaps longer than a segment; each value stands at a whole minute.
    rng, rows = np.random.default_rng(8), []
    start = dt.datetime(2014, 10, 1, 7, 58)
    for rec, n in (("a", 400), ("b", 3), ("c", 1)):
        minutes = np.sort(rng.choice(np.arange(4000 if n > 3 else 5), n, replace=False))
        rows += [(rec, start + dt.timedelta(minutes=int(m)), None if rng.random() < 0.4 else float(m), rng.random() < 0.9) for m in minutes]
    df = spark.createDataFrame(rows, "rec string, t timestamp_ntz, x double, inside boolean")
    for steps in (7, 10_000):
        grid = fill_gaps(df, ["rec"], "t", "1 minute", ["x"], F.col("inside"), "at", segment_steps=steps)
        got = {(r.rec, r.t): (r.x, r["at"], r.filled) for r in carry_forward(grid, ["rec"], "t", "1 minute", {"filled": "x"}, steps).collect()}
        want = {}
        for rec in "abc":
            mine = {t: x for r, t, x, _ in rows if r == rec}
            ends = [t for r, t, _, inside in rows if r == rec and inside]
            last = None
            for at in range(int((max(ends) - min(ends)).total_seconds()) // 60 + 1 if ends else 0):
                t = min(ends) + dt.timedelta(minutes=at)
                last = mine.get(t) if mine.get(t) is not None else last
                want[rec, t] = (mine.get(t), at, last)
        assert got == want


def test_rolling_matches_pandas(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(500, 40, 400)
    x[[3, 50, 51, 52, 200]] = np.nan
    df = spark.createDataFrame([("r", i, None if np.isnan(v) else float(v)) for i, v in enumerate(x)],
                               "rec string, i int, x double")
    order = [F.col("i")]
    got = df.select("i", rolling_mean(["rec"], order, "x", 25, 1).alias("m"),
                    rolling_std(["rec"], order, "x", 150).alias("s")).orderBy("i").collect()
    s = pd.Series(x)
    want_m = s.rolling(25, min_periods=1).mean()
    want_s = s.rolling(150, min_periods=2).std()
    for r, m, sd in zip(got, want_m, want_s):
        assert (r.m is None and np.isnan(m)) or abs(r.m - m) < 1e-9
        assert (r.s is None and np.isnan(sd)) or abs(r.s - sd) < 1e-7


def test_describe_and_correlation_match_pandas(spark):
    rng = np.random.default_rng(11)
    a = rng.normal(0, 1, 300)
    b = 2 * a + rng.normal(0, 0.5, 300)
    c = np.full(300, 4.0)
    b[rng.choice(300, 40, replace=False)] = np.nan
    pdf = pd.DataFrame({"a": a, "b": b, "c": c})
    df = spark.createDataFrame([tuple(None if np.isnan(v) else float(v) for v in row) for row in pdf.to_numpy()],
                               "a double, b double, c double")
    d = {r.measure: r for r in profile.describe(df, ["a", "b", "c"]).collect()}
    for m in ("a", "b"):
        col = pdf[m].dropna()
        assert abs(d[m].q25 - col.quantile(0.25)) < 1e-9 and abs(d[m].q75 - col.quantile(0.75)) < 1e-9
        assert abs(d[m].std - col.std()) < 1e-9
    corr = {(r.a, r.b): r for r in profile.correlation_pairs(df, ["a", "b", "c"]).collect()}
    assert abs(corr[("a", "b")].r - pdf["a"].corr(pdf["b"])) < 1e-9
    assert corr[("a", "b")].n == pdf[["a", "b"]].dropna().shape[0]
    assert corr[("a", "c")].r is None and corr[("b", "c")].r is None


def test_transposed_means(spark):
    df = spark.createDataFrame([("a", 1.0, 10), ("a", 3.0, 20), ("b", 5.0, None), (None, 9.0, 1)],
                               "kind string, x double, y int")
    got = {r.measure: (r.a, r.b) for r in profile.transposed_means(df, "kind", ["x", "y"]).collect()}
    assert got == {"x": (2.0, 5.0), "y": (15.0, None)}


def test_blocked_windows_equal_unblocked(spark):
    from strata.plans import diaries, sensors
    from tests.conftest import sf_dir
    from tests.oracle import rows_of
    base = sf_dir("0.1")
    assert rows_of(diaries.glucose_smoothing(spark, base, block_rows=37)) == \
        rows_of(diaries.glucose_smoothing(spark, base))
    # A made-up gap-free 1 Hz recording of 5000 seconds, long enough to be cut.
    rng = np.random.default_rng(9)
    start = dt.datetime(2014, 10, 1)
    rows = [("c", "s", "r", start + dt.timedelta(seconds=i), float(rng.normal(600, 30)) if i % 97 else None,
             float(rng.normal(500, 20))) for i in range(5000)]
    a = spark.createDataFrame(rows, "cohort string, subject string, recording string, second timestamp_ntz, "
                                    "b_wf_mean double, ecg_wf_mean double")
    assert rows_of(sensors.signal_windows(a, block_rows=1600), 7) == rows_of(sensors.signal_windows(a), 7)
