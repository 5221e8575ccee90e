import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from strata.plans import sensors, sensors_sql
from tests.conftest import odd_dir, sf_dir
from tests.oracle import assert_matches, duck

CASES = [
    (sensors.summary_prune, sensors_sql.SUMMARY_PRUNE_SQL),
    (sensors.recording_stats, sensors_sql.RECORDING_STATS_SQL),
    (sensors.sensor_describe, sensors_sql.SENSOR_DESCRIBE_SQL),
    (sensors.sensor_share_where, sensors_sql.SENSOR_SHARE_WHERE_SQL),
    (sensors.sensor_correlation, sensors_sql.SENSOR_CORRELATION_SQL),
    (sensors.hr_histogram, sensors_sql.HR_HISTOGRAM_SQL),
    (sensors.sensor_central_tendency, sensors_sql.SENSOR_CENTRAL_TENDENCY_SQL),
    (sensors.summary_resample, sensors_sql.SUMMARY_RESAMPLE_SQL),
    (sensors.summary_skip_warmup, sensors_sql.SUMMARY_SKIP_WARMUP_SQL),
    (sensors.align_signals, sensors_sql.ALIGN_SIGNALS_SQL),
    (sensors.aligned_signal_windows, sensors_sql.ALIGNED_SIGNAL_WINDOWS_SQL),
    (sensors.signal_standardize, sensors_sql.SIGNAL_STANDARDIZE_SQL),
    (sensors.sensor_time_slice, sensors_sql.SENSOR_TIME_SLICE_SQL),
    (sensors.vitals_with_glucose, sensors_sql.VITALS_WITH_GLUCOSE_SQL),
]


@pytest.mark.parametrize("base", [sf_dir("0.01"), odd_dir()], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, base, query, sql):
    assert_matches(query(spark, base), duck(base), sql, digits=5)


def test_approx_quartiles_rank_error(spark):
    base = odd_dir()
    got = sensors.waveform_quantiles_approx(spark, base).collect()
    samples = sensors.wave_samples(spark, base).collect()
    groups = {}
    for r in samples:
        for m, ch in sensors.WAVE_MEASURES.items():
            v = getattr(r, m)
            if r.channel == ch and v is not None:
                groups.setdefault((r.cohort, r.subject, r.recording, m), []).append(v)
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r.cohort, r.subject, r.recording, r.measure)])
        assert r.n == len(vals)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert q in vals
            lo = sum(v < q for v in vals)
            hi = sum(v <= q for v in vals)
            target = p * len(vals)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1


def test_constant_columns_and_null_profile(spark):
    base = sf_dir("0.01")
    cols = {r.column_name: r for r in sensors.sensor_constant_columns(spark, base).collect()}
    assert "rssi" in cols and cols["rssi"].min == cols["rssi"].max
    prof = {r.column_name: r for r in sensors.sensor_null_profile(spark, base).collect()}
    assert prof["hr"].data_type == "int" and prof["br"].data_type == "double"
    assert prof["time"].non_null == spark.read.parquet(f"{base}/sensor_summary.parquet").count()


def test_prune_refuses_to_overwrite_input(spark):
    base = sf_dir("0.001")
    with pytest.raises(ValueError):
        sensors.summary_prune(spark, base, out_dir=f"{base}/sensor_summary.parquet")


def test_decompose_heart_rates(spark):
    rows = sensors.hr_seasonal_decompose(spark, sf_dir("0.1")).collect()
    known = {}
    for r in rows:
        if r.hr is not None:
            known.setdefault((r.cohort, r.subject, r.recording), []).append(r)
    assert any(len(series) >= 20 for series in known.values())
    for series in known.values():
        for r in series:
            assert (r.trend is None) == (r.seasonal is None) == (r.resid is None) == (len(series) < 20)
            assert r.trend is None or abs(r.trend + r.seasonal + r.resid - r.hr) < 1e-9


@pytest.mark.parametrize("period", [4, 5])
def test_decompose_recovers_a_planted_trend_and_season(spark, period):
    from strata.operators.timeseries import decompose
    season = [3.0, -1.0, -2.0, 0.0, 0.0][:period]
    rows = [("a", i, 10 + 0.5 * i + season[i % period]) for i in range(6 * period)] + [("short", i, 1.0) for i in range(2 * period - 1)]
    got = decompose(spark.createDataFrame(rows, "k string, i bigint, x double"), ["k"], "i", "x", period).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.k == "short":
            assert r.trend is r.seasonal is r.resid is None
        else:
            assert (r.trend, r.seasonal, r.resid) == pytest.approx((10 + 0.5 * r.i, season[r.i % period], 0), abs=1e-9)


def _wave_series(base, channels):
    """Distinct samples per recording and channel in time order."""
    w = pq.read_table(f"{base}/waveforms.parquet").to_pandas().drop_duplicates(["cohort", "subject", "recording", "channel", "time"])
    w = w[w.channel.isin(channels)]
    w["ts"] = pd.to_datetime(w.time, format="%d/%m/%Y %H:%M:%S.%f", errors="coerce")
    return w.dropna(subset=["ts"]).sort_values(["ts", "time"]).groupby(["cohort", "subject", "recording", "channel"])


def test_breathing_parts(spark):
    want = {k[:3]: g.breathing.dropna().to_numpy() for k, g in _wave_series(sf_dir("0.01"), ["breathing"])}
    got = {}
    for r in sensors.breathing_decompose(spark, sf_dir("0.01")).orderBy("position").collect():
        got.setdefault((r.cohort, r.subject, r.recording), []).append(r)
    assert {k: len(v) for k, v in got.items()} == {k: len(v) for k, v in want.items()}
    for key, x in want.items():
        if len(x) < 50:
            continue
        trend = np.convolve(x, np.ones(25) / 25, "valid")
        places = np.arange(len(x))
        ends = [np.polyval(np.polyfit(places[part] , trend[at], 1), places[out]) for part, at, out in (
            (slice(12, 37), slice(0, 25), slice(0, 12)), (slice(-37, -12), slice(-25, None), slice(-12, None)))]
        trend = np.concatenate([ends[0], trend, ends[1]])
        season = np.array([(x - trend)[p::25].mean() for p in range(25)])
        assert [r.trend for r in got[key]] == pytest.approx(trend, abs=1e-6)
        assert [r.seasonal for r in got[key]] == pytest.approx((season - season.mean())[places % 25], abs=1e-6)


def test_thinned_waveforms(spark):
    want = {(*k, i): t for k, g in _wave_series(sf_dir("0.01"), ["accel", "breathing", "ecg"]) for i, t in enumerate(g.ts) if i % 50 == 0}
    got = {(r.cohort, r.subject, r.recording, r.channel, r.position): r.ts for r in sensors.waveform_thin(spark, sf_dir("0.01")).collect()}
    assert got == {k: t.to_pydatetime() for k, t in want.items()}


def test_subject_sensor_days_matches_sql(spark):
    for base in (sf_dir("0.01"), odd_dir()):
        assert_matches(sensors.subject_sensor_days(spark, base), duck(base), sensors_sql.SUBJECT_SENSOR_DAYS_SQL)


def test_constant_columns_and_null_profile_match_pandas(spark):
    import pyarrow.parquet as pq
    from strata.sources.schemas import SENSOR_SUMMARY_COLUMNS
    base = sf_dir("0.1")
    raw = pq.read_table(f"{base}/sensor_summary.parquet").to_pandas()
    prof = {r.column_name: r.non_null for r in sensors.sensor_null_profile(spark, base).collect()}
    assert prof == {c: int(raw[c].notna().sum()) for c in raw.columns}
    distinct = raw.drop_duplicates(["cohort", "subject", "recording", "time"])
    want = {}
    for c in SENSOR_SUMMARY_COLUMNS:
        g = distinct.groupby(["cohort", "subject", "recording"])[c].agg(["count", "min", "max"])
        const = g[(g["count"] > 1) & (g["min"] == g["max"])]["min"].astype(float)
        if len(const):
            want[c] = (len(const), const.mean(), const.std() if len(const) > 1 else None, const.min(), const.max())
    got = {r.column_name: r for r in sensors.sensor_constant_columns(spark, base).collect()}
    assert set(got) == set(want)
    for c, (n, mean, std, lo, hi) in want.items():
        r = got[c]
        assert r.recordings == n and abs(r.mean - mean) < 1e-6 and r.min == lo and r.max == hi
        assert (std is None and r.std is None) or abs(r.std - std) < 1e-6
