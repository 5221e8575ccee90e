"""Wearable sensor data: summary cleaning and profiling, resampling and signal alignment.

``sensor_summary`` has one row per second of a chest-strap recording;
``waveforms`` holds the raw 25 to 250 Hz samples of three channels. Rows
equal in their key columns are copies, so de-duplication is done on the key
after projecting only the needed columns, which keeps dropped columns out of
the shuffle. Every per-recording computation is keyed by (cohort, subject,
recording) and every per-second one by (recording, second), which spreads
even the largest subject over many tasks.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.times import floor_time, ntz, parse_day_first, round_hour
from strata.operators import profile
from strata.operators.ml import run_concurrently
from strata.operators.relational import drop_copies, positions, task_count, union_all
from strata.operators.timeseries import autocorrelation, carry_forward, decompose, fill_gaps, repeat_after, resample, sessions
from strata.operators.windows import (BLOCK_ROWS, block_series, lag_difference, rolling_mean, rolling_std,
                                      slice_rows, standardize)
from strata.session import cut_lineage, output_path, tidy
from strata.plans.diaries import fill_unknown, readings
from strata.sources import io
from strata.sources.io import read_headed_tree
from strata.sources.schemas import SENSOR_INT_COLUMNS, SENSOR_SUMMARY_COLUMNS
from strata.sources.tables import load

REC = ["cohort", "subject", "recording"]
KEPT = ["hr", "br", "posture", "activity", "peak_accel", "battery_level", "ecg_amplitude", "ecg_noise",
        "hr_confidence", "vertical_min", "vertical_peak", "lateral_min", "lateral_peak", "sagittal_min",
        "sagittal_peak"]
SENTINEL = 65535
MIN_HR, MIN_BR = 25, 4
WARMUP_ROWS = 60
ALIGNED_COLUMNS = ["v_mean", "l_mean", "s_mean", "v_std", "l_std", "s_std", "b_wf_mean", "b_wf_std",
                   "ecg_wf_mean", "ecg_wf_std"]
ALIGNED_SCHEMA = ("second timestamp_ntz, " + ", ".join(f"{c} double" for c in ALIGNED_COLUMNS)
                  + ", recording string, cohort string, subject string")
WAVE_MEASURES = {"vertical": "accel", "lateral": "accel", "sagittal": "accel", "breathing": "breathing",
                 "ecg": "ecg"}


def _kept_type(c: str) -> str:
    return "int" if c in SENSOR_INT_COLUMNS else "double"


# ---------------------------------------------------------------- summaries

def clean_summary(spark: SparkSession, base: str) -> DataFrame:
    """Distinct summary rows, time parsed, kept measures with sentinels and glitches made NULL."""
    return clean_measures(drop_copies(load(spark, base, "sensor_summary", *REC, "time", *KEPT), [*REC, "time"]))


def clean_measures(raw: DataFrame) -> DataFrame:
    """Parse the time and make sentinels and impossible readings NULL in the kept measures."""
    cols = []
    for c in KEPT:
        v = F.col(c)
        ok = v != SENTINEL
        if c == "hr":
            ok = ok & (v >= MIN_HR)
        elif c == "br":
            ok = ok & (v >= MIN_BR)
        cols.append(F.when(ok, v).cast(_kept_type(c)).alias(c))
    return raw.select(*REC, parse_day_first(F.col("time")).alias("ts"), *cols)


@tidy
def summary_prune(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Pruning job: write the clean summary to a new path, one folder per recording."""
    path = out_dir or output_path(spark, "sensors", "summary_pruned")
    source = posixpath.normpath(posixpath.join(base, "sensor_summary.parquet"))
    if posixpath.normpath(path) == source:
        raise ValueError("the pruned summary must be written to a new path, not over its input")
    io.write_parquet(clean_summary(spark, base), path, partition_by=REC)
    schema = ("ts timestamp_ntz, " + ", ".join(f"{c} {_kept_type(c)}" for c in KEPT)
              + ", cohort string, subject string, recording string")
    return spark.read.schema(schema).parquet(path).select(*REC, "ts", *KEPT)


def recording_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per recording: date, rounded start and end hours, true duration; subject totals."""
    t = load(spark, base, "sensor_summary", *REC, "time").select(*REC, parse_day_first(F.col("time")).alias("ts"))
    rec = (t.where(F.col("ts").isNotNull()).groupBy(*REC)
            .agg(F.min("ts").alias("_start"), F.max("ts").alias("_end")))
    rec = rec.select(*REC, F.to_date("_start").alias("rec_date"), round_hour(F.col("_start")).alias("start_hour"),
                     round_hour(F.col("_end")).alias("end_hour"),
                     (F.timestamp_diff("MICROSECOND", F.col("_start"), F.col("_end")) / 3.6e9).alias("hours"))
    w = Window.partitionBy("cohort", "subject")
    return rec.select("*", F.sum("hours").over(w).alias("subject_hours"),
                      F.count("*").over(w).alias("subject_recordings"))


def sensor_describe(spark: SparkSession, base: str) -> DataFrame:
    """count, mean, std, min, quartiles, max of each kept measure."""
    return profile.describe(clean_summary(spark, base), KEPT)


def sensor_null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Type and non-NULL count of every raw summary column."""
    return profile.null_profile(load(spark, base, "sensor_summary"))


def sensor_share_where(spark: SparkSession, base: str) -> DataFrame:
    """Share of summary rows with zero HR confidence, confidence of 20 or more, and 65535 sentinels."""
    raw = load(spark, base, "sensor_summary", "hr_confidence", "hrv", "br_amplitude")
    return profile.share_where(raw, {
        "hr_confidence_zero": F.col("hr_confidence") == 0,
        "hr_confidence_20_plus": F.col("hr_confidence") >= 20,
        "hrv_65535": F.col("hrv") == SENTINEL,
        "br_amplitude_65535": F.col("br_amplitude") == SENTINEL,
    })


def sensor_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pearson r of each pair of kept measures over rows where both are present."""
    return profile.correlation_pairs(clean_summary(spark, base), KEPT)


def hr_histogram(spark: SparkSession, base: str, bins: int = 10) -> DataFrame:
    """Equal-width bin counts of cleaned heart rate."""
    return profile.histogram(clean_summary(spark, base), "hr", bins)


def sensor_central_tendency(spark: SparkSession, base: str) -> DataFrame:
    """Median, mean and mode of each kept measure."""
    return profile.central_tendency(clean_summary(spark, base), KEPT)


def sensor_constant_columns(spark: SparkSession, base: str) -> DataFrame:
    """Numeric columns constant within some recording, with statistics of those constants.

    One aggregation per recording computes min, max and count of every
    column; the per-recording result (one row per recording) is unpivoted
    and summarised per column.
    """
    raw = drop_copies(load(spark, base, "sensor_summary"), [*REC, "time"])
    per_rec = raw.groupBy(*REC).agg(*[x for c in SENSOR_SUMMARY_COLUMNS for x in (
        F.min(F.col(c).cast("double")).alias(f"{c}__min"), F.max(F.col(c).cast("double")).alias(f"{c}__max"),
        F.count(c).alias(f"{c}__n"))])
    long = per_rec.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__min").alias("lo"), F.col(f"{c}__max").alias("hi"),
                 F.col(f"{c}__n").alias("n")) for c in SENSOR_SUMMARY_COLUMNS])).alias("s")).select("s.*")
    const = long.where((F.col("n") > 1) & (F.col("lo") == F.col("hi")))
    return const.groupBy("column_name").agg(
        F.count("*").alias("recordings"), F.avg("lo").alias("mean"), F.stddev_samp("lo").alias("std"),
        F.min("lo").alias("min"), F.max("lo").alias("max"))


def minute_grid(spark: SparkSession, base: str) -> DataFrame:
    """(recording keys, minute_start, hr_mean, hr_filled) on a gap-free minute grid."""
    s = clean_summary(spark, base).where(F.col("ts").isNotNull())
    grid = resample(s, REC, "ts", "1 minute", {"hr_mean": F.avg("hr")}, "minute_start")
    return carry_forward(grid, REC, "minute_start", "1 minute", {"hr_filled": "hr_mean"})


def summary_resample(spark: SparkSession, base: str) -> DataFrame:
    """Per-minute mean heart rate of each recording, with the last mean carried forward."""
    return minute_grid(spark, base)


def summary_skip_warmup(spark: SparkSession, base: str, skip: int = WARMUP_ROWS) -> DataFrame:
    """Each recording's rows after the first ``skip`` (the device warm-up), numbered in time order.

    Rows are numbered by time, then heart rate, then the time text. After
    copies are removed on (recording, time text) that order is total within
    a recording, so later columns can never break a tie and only the
    needed columns are read.
    """
    return after_warmup(spark, base, ["hr", "br"], skip).select(*REC, "ts", "position", "hr", "br")


def after_warmup(spark: SparkSession, base: str, measures: list[str], skip: int = WARMUP_ROWS) -> DataFrame:
    """The raw rows behind :func:`summary_skip_warmup`, with ``measures``; heart rate must be among them."""
    raw = drop_copies(load(spark, base, "sensor_summary", *REC, "time", *measures), [*REC, "time"])
    raw = raw.withColumn("ts", parse_day_first(F.col("time"))).where(F.col("ts").isNotNull())
    return positions(raw, REC, [F.col("ts"), F.col("hr").asc_nulls_first(), F.col("time")]).where(F.col("position") > skip)


def hr_seasonal_decompose(spark: SparkSession, base: str, period: int = 10) -> DataFrame:
    """Additive split of each recording's per-minute heart rate into trend, seasonal and residual.

    The carried-forward minute series is used, so gaps do not break it. Most
    recordings last well under two hours, hence a period of ten minutes.
    Recordings shorter than two periods, and minutes before the first heart
    rate, keep their rows with NULL parts.
    """
    g = cut_lineage(minute_grid(spark, base).select(*REC, "minute_start", F.col("hr_filled").alias("hr")), "minute-grid")
    known = g.where("hr is not null")
    start = known.groupBy(*REC).agg(F.min("minute_start").alias("_start"))
    series = known.join(start, REC).withColumn("_i", F.timestamp_diff("MINUTE", "_start", "minute_start")).drop("_start")
    parts = decompose(series, REC, "_i", "hr", period).drop("_i")
    return parts.unionByName(g.where("hr is null"), allowMissingColumns=True)


# ---------------------------------------------------------------- raw signals

def raw_samples(spark: SparkSession, base: str, channel: str | None = None) -> DataFrame:
    w = load(spark, base, "waveforms")
    return w if channel is None else w.where(F.col("channel") == channel)


def wave_tasks(spark: SparkSession, base: str, channel: str | None = None) -> int | None:
    """How many tasks should put the raw samples in order."""
    return task_count(raw_samples(spark, base, channel))


def wave_samples(spark: SparkSession, base: str, channel: str | None = None) -> DataFrame:
    """Distinct raw samples with parsed time (optionally one channel, filtered at the scan)."""
    return distinct_samples(raw_samples(spark, base, channel))


def distinct_samples(raw: DataFrame) -> DataFrame:
    """``raw`` without copies and with parsed time. Samples of one second stay together, so that later sums per second are made before a shuffle."""
    w = drop_copies(raw, [*REC, "channel", "time"], near=F.xxhash64(*REC, F.substring("time", 1, 19)))
    return w.withColumn("ts", parse_day_first(F.col("time"))).where(F.col("ts").isNotNull())


def align_frame(samples: DataFrame, index: str | None = None) -> DataFrame:
    """1 Hz means and sample deviations of the three channels on each recording's accel span.

    One aggregation by (recording, second) computes all ten statistics with
    channel-conditional aggregates; the per-second table, not the raw
    samples, is joined onto the grid of accel seconds.
    """
    s = samples.withColumn("second", floor_time(F.col("ts"), 1))
    ch = F.col("channel")

    def on(name, col):
        return F.when(ch == name, F.col(col))

    per_second = s.groupBy(*REC, "second").agg(
        F.avg(on("accel", "vertical")).alias("v_mean"), F.avg(on("accel", "lateral")).alias("l_mean"),
        F.avg(on("accel", "sagittal")).alias("s_mean"), F.stddev_samp(on("accel", "vertical")).alias("v_std"),
        F.stddev_samp(on("accel", "lateral")).alias("l_std"), F.stddev_samp(on("accel", "sagittal")).alias("s_std"),
        F.avg(on("breathing", "breathing")).alias("b_wf_mean"),
        F.stddev_samp(on("breathing", "breathing")).alias("b_wf_std"),
        F.avg(on("ecg", "ecg")).alias("ecg_wf_mean"), F.stddev_samp(on("ecg", "ecg")).alias("ecg_wf_std"),
        F.count_if(ch == "accel").alias("_accel"))
    return fill_gaps(per_second, REC, "second", "1 second", ALIGNED_COLUMNS, F.col("_accel") > 0, index)


def aligned(spark: SparkSession, base: str) -> DataFrame:
    return align_frame(wave_samples(spark, base))


@tidy
def align_signals(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Resampling job: raw samples to one 1 Hz table, written one folder per cohort and subject."""
    path = out_dir or output_path(spark, "sensors", "aligned")
    io.write_parquet(aligned(spark, base), path, partition_by=["cohort", "subject"])
    return spark.read.schema(ALIGNED_SCHEMA).parquet(path).select(*REC, "second", *ALIGNED_COLUMNS)


def aligned_signal_windows(spark: SparkSession, base: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Lag differences and trailing rolling statistics of the aligned breathing and ECG means.

    The 1 Hz grid has no gaps, so a row's position is its offset in seconds
    from the recording's first second; recordings are cut into blocks
    padded with the 1500 seconds the widest frame reaches back, so no
    window holds a whole recording.
    """
    return signal_windows(align_frame(wave_samples(spark, base), index="_pos"), block_rows)


def signal_windows(a: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The lag and rolling columns of :func:`aligned_signal_windows` for any gap-free 1 Hz table.

    ``_pos`` (seconds since the recording's first second) is used when
    present, else derived from the recording's first second.
    """
    if "_pos" not in a.columns:
        start = a.groupBy(*REC).agg(F.min("second").alias("_start"))
        a = a.join(start, REC).withColumn("_pos", F.timestamp_diff("SECOND", F.col("_start"), F.col("second")))
    blocks = block_series(a, REC, "_pos", reach_back=1500, reach_ahead=0, block_rows=block_rows)
    keys, order = [*REC, "_blk"], [F.col("second")]
    out = blocks.select(*REC, "second", "_own",
                        lag_difference(keys, order, "b_wf_mean", 1).alias("b_diff1"),
                        lag_difference(keys, order, "b_wf_mean", 25).alias("b_diff25"),
                        rolling_mean(keys, order, "b_wf_mean", 25, 1).alias("b_roll25"),
                        rolling_std(keys, order, "ecg_wf_mean", 1500).alias("ecg_roll_std1500"))
    return out.where("_own").drop("_own")


def signal_standardize(spark: SparkSession, base: str) -> DataFrame:
    """Per-recording z-scores of the aligned breathing and ECG means (population deviation)."""
    a = aligned(spark, base).select(*REC, "second", "b_wf_mean", "ecg_wf_mean")
    return standardize(a, REC, {"b_z": "b_wf_mean", "ecg_z": "ecg_wf_mean"}).select(
        *REC, "second", "b_z", "ecg_z")


def sensor_time_slice(spark: SparkSession, base: str, channel: str = "breathing",
                      start: dt.datetime = dt.datetime(2014, 10, 1),
                      end: dt.datetime = dt.datetime(2014, 10, 4, 23, 59, 59, 999000)) -> DataFrame:
    """Raw samples of one channel with time in [start, end], both ends included."""
    value = {"accel": "vertical", "breathing": "breathing", "ecg": "ecg"}[channel]
    s = wave_samples(spark, base, channel)
    lo, hi = ntz(start), ntz(end)
    return s.where(F.col("ts").between(lo, hi)).select(*REC, "ts", F.col(value).alias("value"))


def waveform_quantiles_approx(spark: SparkSession, base: str, accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles of every raw signal column per recording.

    ``percentile_approx`` keeps a mergeable sketch per group, so even the
    largest recording is summarised map-side; with ``accuracy`` 1000 the
    rank error is at most 0.1% of the group, and every quantile is an
    actual sample value. Counts are exact.
    """
    s = wave_samples(spark, base)
    pairs = s.select(*REC, F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.when(F.col("channel") == ch, F.col(m)).alias("value"))
        for m, ch in WAVE_MEASURES.items()])).alias("p")).select(*REC, "p.*").where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return (pairs.groupBy(*REC, "measure").agg(F.count("*").alias("n"), q.alias("_q"))
                 .select(*REC, "measure", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                         F.col("_q")[2].alias("q75")))


def subject_sensor_days(spark: SparkSession, base: str) -> DataFrame:
    """Per subject and calendar day: hours worn and mean cleaned heart and breathing rate.

    Each summary row is one second of wear, so worn hours are distinct
    summary rows with a parsed time over 3600.
    """
    s = clean_summary(spark, base).where(F.col("ts").isNotNull())
    return s.groupBy("cohort", "subject", F.to_date("ts").alias("day")).agg(
        (F.count("*") / 3600.0).alias("worn_hours"), F.avg("hr").alias("mean_hr"), F.avg("br").alias("mean_br"))


def breathing_decompose(spark: SparkSession, base: str, period: int = 25) -> DataFrame:
    """Trend, seasonal and residual parts of each recording's raw breathing signal; a period is one second."""
    w = wave_samples(spark, base, "breathing").where("breathing is not null").select(*REC, "ts", "breathing")
    numbered = positions(w, REC, [F.col("ts"), F.col("breathing")], tasks=wave_tasks(spark, base, "breathing")).withColumn("position", F.col("position").cast("long") - 1)
    return decompose(numbered, REC, "position", "breathing", period).select(
        *REC, "position", "ts", "breathing", "trend", "seasonal", "resid")


def waveform_thin(spark: SparkSession, base: str, start: int = 0, stop: int | None = None, step: int = 50) -> DataFrame:
    """Every ``step``-th raw sample of each recording's channels, to look over whole recordings."""
    numbered = positions(wave_samples(spark, base), [*REC, "channel"], [F.col("ts"), F.col("time")], tasks=wave_tasks(spark, base))
    kept = numbered.withColumn("position", F.col("position").cast("long") - 1).where(slice_rows(F.col("position"), start, stop, step))
    return kept.select(*REC, "channel", "position", "ts", "vertical", "lateral", "sagittal", "breathing", "ecg")


def latest_reading(events: DataFrame, glucose: DataFrame, at: str) -> DataFrame:
    """``events`` (cohort, subject, a time ``at``) with the subject's latest reading up to then: reading_ts, glucose.

    Both are put in order within each subject's day. A reading from an earlier day comes from a table with one row for
    each subject and day, so no task holds all of a subject's rows. Of readings at one time the largest counts.
    """
    who = ["cohort", "subject"]
    events = events.withColumn("_day", F.to_date(at))
    known = glucose.select(*who, F.to_date("reading_ts").alias("_day"), F.struct("reading_ts", "glucose").alias("_reading"))
    marks = known.withColumn(at, F.col("_reading.reading_ts"))
    line = events.withColumn("_event", F.lit(True)).unionByName(marks, allowMissingColumns=True)
    within = Window.partitionBy(*who, "_day").orderBy(at).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    line = line.withColumn("_reading", F.max("_reading").over(within)).where("_event")
    days = known.groupBy(*who, "_day").agg(F.max("_reading").alias("_last")).unionByName(events.select(*who, "_day").distinct(), allowMissingColumns=True)
    before = Window.partitionBy(*who).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.groupBy(*who, "_day").agg(F.max("_last").alias("_last")).withColumn("_last", F.max("_last").over(before))
    found = line.join(earlier, [*who, "_day"]).withColumn("_reading", F.coalesce("_reading", "_last"))
    return found.select(*[c for c in events.columns if c != "_day"], "_reading.reading_ts", "_reading.glucose")


def vitals_with_glucose(spark: SparkSession, base: str) -> DataFrame:
    """Per-minute heart rate, breathing rate and activity of each recording, with the wearer's latest glucose reading."""
    rows = clean_summary(spark, base).where("ts is not null").withColumn("minute_start", floor_time(F.col("ts"), 60))
    minutes = rows.groupBy(*REC, "minute_start").agg(*[F.avg(c).alias(f"{c}_mean") for c in ("hr", "br", "activity")])
    known = readings(spark, base).where("reading_ts is not null and glucose is not null")
    return latest_reading(cut_lineage(minutes, "vitals"), known, "minute_start")


RECORDING_FILES = "*/*/sensor_data/*/*_Summary.csv"
RECORDING_PATH = r"([^/]+)/([^/]+)/sensor_data/([^/]+)/[^/]+_Summary\.csv"
LOADED = ["time", "hr", "br", "hrv", "posture", "activity", "skin_temp"]


def load_recordings(spark: SparkSession, root: str) -> DataFrame:
    """Load job: the summary files under ``root``/cohort/subject/sensor_data/recording as one table.

    Devices differ in the columns they write and in their order; columns are matched by their names. Repeated rows count
    once, and recordings without a summary file are skipped.
    """
    fields = {c: _kept_type(c) for c in LOADED} | {"time": "string"}
    return read_headed_tree(spark, posixpath.join(root, RECORDING_FILES), RECORDING_PATH, REC, fields).distinct()


def wear_sessions(spark: SparkSession, base: str, gap_minutes: int = 60) -> DataFrame:
    """When each subject wore the sensor: stretches of summary rows without a pause of over ``gap_minutes``, however recordings cut them."""
    rows = load(spark, base, "sensor_summary", *REC, "time").select(*REC, parse_day_first(F.col("time")).alias("ts"))
    return sessions(rows, ["cohort", "subject"], "ts", "recording", 60 * gap_minutes).withColumnsRenamed({"sources": "recordings", "seconds": "worn_seconds"})


#: Rows a second of the signals that repeat with breath and heartbeat.
RATES = {"breathing": 25, "ecg": 250}


def signal_period(spark: SparkSession, base: str, longest_seconds: int = 10) -> DataFrame:
    """How often breathing and heartbeat repeat in each recording's raw signals: the lag at which they are most like themselves.

    Signals without such a lag within ``longest_seconds`` and half their length have NULLs. Gaps in time don't count.
    """
    keys = [*REC, "channel"]
    found = []
    for channel, rate in RATES.items():
        value = F.col(channel)
        samples = wave_samples(spark, base, channel).where(value.isNotNull() & ~F.isnan(value)).select(*keys, "ts", value.alias("value"))
        series = cut_lineage(positions(samples, keys, [F.col("ts"), F.col("value")], tasks=wave_tasks(spark, base, channel)), f"{channel}-series")
        lengths = series.groupBy(*keys).agg(F.count("*").alias("n"))
        correlations = autocorrelation(series, keys, "position", "value", longest_seconds * rate + 1).join(lengths, keys)
        best = repeat_after(correlations, keys, F.least(F.col("n") / 2, F.lit(longest_seconds * rate)))
        found.append(lengths.join(best, keys, "left").select(*keys, "n", F.col("lag").cast("int").alias("period_rows"), (F.lit(60.0 * rate) / F.col("lag")).alias("per_minute"), F.col("r").alias("strength")))
    return union_all(*found)


# ---------------------------------------------------------------- cohort from sensor data

def recording_features(spark: SparkSession, base: str) -> DataFrame:
    """Mean, deviation and approximate quartiles of each kept measure per recording, after the warm-up; NULL where it has none."""
    rows = clean_measures(after_warmup(spark, base, KEPT))
    spread = lambda c: F.percentile_approx(F.col(c).cast("double"), [0.25, 0.75], 1000)
    wide = rows.groupBy(*REC).agg(*[x for c in KEPT for x in (F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_std"), spread(c).alias(f"{c}_q"))])
    return wide.select(*REC, *[x for c in KEPT for x in (f"{c}_mean", f"{c}_std", F.get(f"{c}_q", F.lit(0)).alias(f"{c}_q25"), F.get(f"{c}_q", F.lit(1)).alias(f"{c}_q75"))])


def subject_folds(rows: DataFrame, folds: int, seed: int) -> DataFrame:
    """``rows`` with ``fold`` (from 1): whole subjects, dealt out within each cohort in seeded order."""
    subjects = positions(rows.select("cohort", "subject").distinct(), ["cohort"], [F.xxhash64(F.lit(seed), "cohort", "subject"), F.col("subject")], "_at")
    return rows.join(subjects, ["cohort", "subject"]).withColumn("fold", F.pmod(F.col("_at") - 1, F.lit(folds)) + 1).drop("_at")


@tidy
def sensor_cohort_classifier(spark: SparkSession, base: str, folds: int = 5, seed: int = 1, out_dir: str | None = None) -> DataFrame:
    """Model job: how likely each recording is from the diabetes cohort, by a forest that never saw its subject.

    Unknown features take their mean over the training rows. If these are all of one cohort, the probability is that
    cohort's; without any it is 0.5. The scores are written and returned, with the accuracy per fold and over all (fold 0) beside them.
    """
    rows = recording_features(spark, base).withColumn("actual", (F.col("cohort") == "diabetes_subset").cast("int"))
    rows = cut_lineage(subject_folds(cut_lineage(rows, "recording-features"), folds, seed), "recording-folds")
    features = [c for c in rows.columns if c not in (*REC, "actual", "fold")]
    model = Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"),
                             RandomForestClassifier(labelCol="actual", numTrees=100, maxDepth=8, seed=seed, probabilityCol="_p")])

    def scored(fold: int) -> DataFrame:
        train, test = rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
        labels = [r.actual for r in train.select("actual").distinct().collect()]
        if len(labels) < 2:
            return test.select(*REC, "fold", "actual", F.lit(float(labels[0]) if labels else 0.5).alias("probability"))
        fitted = model.fit(fill_unknown(train, train, features))
        return fitted.transform(fill_unknown(test, train, features)).select(*REC, "fold", "actual", vector_to_array("_p")[1].alias("probability"))

    found = union_all(*run_concurrently([lambda f=f: scored(f) for f in range(1, folds + 1)]))
    path = out_dir or output_path(spark, "sensors", "cohort_classifier")
    io.write_parquet(found.withColumn("predicted", (F.col("probability") >= 0.5).cast("int")), posixpath.join(path, "scores"))
    result = spark.read.parquet(posixpath.join(path, "scores"))
    right = F.avg((F.col("actual") == F.col("predicted")).cast("int")).alias("accuracy")
    io.write_parquet(result.groupBy("fold").agg(right).unionByName(result.agg(F.lit(0).alias("fold"), right)), posixpath.join(path, "accuracy"))
    return result
