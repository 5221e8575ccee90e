"""Health diaries: glucose and meal logs repaired, profiled, smoothed and modelled.

*Readings* are the distinct repaired glucose rows (cohort, subject,
reading_ts, glucose, type). Everything is keyed by (cohort, subject); the
study is one long table, not a folder per subject, so per-subject loops of
the source become grouped aggregations and partitioned windows.

Scale notes. Per-subject statistics aggregate map-side first; ordered
operators (smoothing, the between-readings join) use windows partitioned by
subject, whose frames are bounded or running, so a task streams through a
subject's series without buffering it whole.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.times import (clock_text, combine_date_time, floor_time, hours_since, is_decimal,
                                    minute_of_day, ntz, repair_decimal)
from strata.operators import profile
from strata.operators.ml import (confusion_matrix, hash_folds, hash_split, regression_errors, run_concurrently,
                                 stratified_folds)
from strata.operators.timeseries import linear_trend
from strata.operators.relational import positions
from strata.operators.windows import BLOCK_ROWS, block_series, centered_mean, centered_weighted_mean, ema, ema_depth
from strata.session import cut_lineage, output_path, tidy
from strata.sources import io
from strata.sources.tables import load

KEYS = ["cohort", "subject"]
MEAL_CODES = ["BB", "AB", "BL", "AL", "BD", "AD"]
STUDY_START = dt.datetime(2014, 10, 1)
GRID_END = dt.datetime(2014, 10, 5)
# Ordinal codes of the meal ratings.
BALANCE_CODES = {"Balance": 1, "Unbalance": 0}
QUALITY_CODES = {"Low quality": 0, "Medium quality": 2, "Good quality": 3}
REROUTE_BALANCE = ["Balance", "Unbalance"]
REROUTE_QUALITY = ["Good quality", "Medium quality", "Low quality"]
MISSING_TEXT = "No information"
BALANCE_TYPO = '8 Balance""'
READING_SCHEMA = "reading_ts timestamp_ntz, glucose double, type string, cohort string, subject string"


def _code(c: Column, codes: dict) -> Column:
    return F.try_element_at(F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(v))]), c)


# ---------------------------------------------------------------- repair

def repair_glucose(raw: DataFrame) -> DataFrame:
    """(cohort, subject, reading_ts, glucose, type) of raw glucose rows (not de-duplicated)."""
    return raw.select("cohort", "subject",
                      combine_date_time(F.col("date"), F.col("time")).alias("reading_ts"),
                      repair_decimal(F.col("glucose")).alias("glucose"), "type")


def readings(spark: SparkSession, base: str) -> DataFrame:
    """Distinct repaired glucose rows."""
    return repair_glucose(load(spark, base, "glucose_log")).distinct()


def raw_readings(spark: SparkSession, base: str) -> DataFrame:
    """Repaired glucose of the distinct raw rows (raw repeats removed before repair)."""
    return repair_glucose(load(spark, base, "glucose_log").distinct())


def repair_food(raw: DataFrame) -> DataFrame:
    """Meal rows: sentinel text to NULL, misplaced calories text moved, one timestamp."""
    cells = [c for c in raw.columns]
    clean = raw.select(*[F.nullif(F.col(c), F.lit(MISSING_TEXT)).alias(c) for c in cells])
    balance = F.when(F.col("balance") == BALANCE_TYPO, F.lit("Balance")).otherwise(F.col("balance"))
    cal = F.trim(F.col("calories"))
    digits = cal.rlike("^[0-9]+$")
    moved = F.col("calories").isNotNull() & ~digits
    return clean.select(
        "cohort", "subject",
        combine_date_time(F.col("date"), F.col("time")).alias("meal_ts"),
        F.when(moved & ~cal.isin(*REROUTE_BALANCE, *REROUTE_QUALITY) & F.col("description").isNull(), cal)
         .otherwise(F.col("description")).alias("description"),
        F.when(digits, cal.try_cast("int")).alias("calories"),
        F.when(moved & cal.isin(*REROUTE_BALANCE), cal).otherwise(balance).alias("balance"),
        F.when(moved & cal.isin(*REROUTE_QUALITY), cal).otherwise(F.col("quality")).alias("quality"),
    ).distinct()


def food_repair(spark: SparkSession, base: str) -> DataFrame:
    """Repaired, de-duplicated meal diary rows."""
    return repair_food(load(spark, base, "food_log"))


def diary_repair(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Diary job: repair both diaries and write one folder per cohort and subject.

    Inputs are read with the declared all-string schema. Both outputs are
    replaced on every run. Returns the repaired glucose rows.
    """
    out = out_dir or output_path(spark, "diaries", "repaired")
    io.write_parquet(readings(spark, base), posixpath.join(out, "glucose"), partition_by=KEYS)
    io.write_parquet(food_repair(spark, base), posixpath.join(out, "food"), partition_by=KEYS)
    # Read back with the declared schema: partition folder names such as
    # subject=00001 must stay text, not be inferred as numbers.
    return (spark.read.schema(READING_SCHEMA).parquet(posixpath.join(out, "glucose"))
            .select("cohort", "subject", "reading_ts", "glucose", "type"))


# ---------------------------------------------------------------- audits and profiles

def diary_type_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per subject file and numeric-looking column: values, numeric values and inferred type."""
    def audit(table: str, col: str) -> DataFrame:
        df = load(spark, base, table, "cohort", "subject", col)
        return (df.groupBy("cohort", "subject")
                  .agg(F.count(col).alias("non_null"), F.count_if(is_decimal(F.col(col))).alias("numeric"))
                  .select(F.lit(table).alias("table_name"), "cohort", "subject", F.lit(col).alias("column_name"),
                          "non_null", "numeric"))
    both = audit("glucose_log", "glucose").unionByName(audit("food_log", "calories"))
    return both.withColumn("inferred_type", F.when(F.col("numeric") == F.col("non_null"), F.lit("double"))
                           .otherwise(F.lit("string")))


def diary_value_domains(spark: SparkSession, base: str) -> DataFrame:
    """Every value of the meal balance and quality columns, NULL included."""
    food = load(spark, base, "food_log", "balance", "quality")
    pairs = food.select(F.explode(F.array(
        F.struct(F.lit("balance").alias("column_name"), F.col("balance").alias("value")),
        F.struct(F.lit("quality").alias("column_name"), F.col("quality").alias("value")))).alias("s"))
    return pairs.select("s.*").distinct()


def subject_glucose_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per subject: total, counts, mean, population deviation and manual readings."""
    return readings(spark, base).groupBy(*KEYS).agg(
        F.coalesce(F.sum("glucose"), F.lit(0.0)).alias("total"), F.count("glucose").alias("non_null"),
        F.count("*").alias("rows"), F.avg("glucose").alias("mean"), F.stddev_pop("glucose").alias("std_pop"),
        F.count_if(F.col("type") == "manual").alias("manual"))


# Consensus target range for continuous glucose, in mmol/L: below 3.9 is low,
# above 10.0 is high.
TARGET_LOW = 3.9
TARGET_HIGH = 10.0


def glucose_time_in_range(spark: SparkSession, base: str, reading_type: str = "cgm",
                          low: float = TARGET_LOW, high: float = TARGET_HIGH) -> DataFrame:
    """Per subject: shares of continuous readings below, within and above the target range
    (ends included in the range), mean glucose and coefficient of variation
    (population deviation over mean).

    The continuous series is sampled at a fixed interval, so a share of
    readings is a share of time. One partial (map-side) aggregation per
    subject; a subject holding most readings adds only one aggregation row
    per task to the shuffle.
    """
    g = F.col("glucose")
    rows = readings(spark, base).where((F.col("type") == reading_type) & g.isNotNull())
    n = F.count("*")
    return rows.groupBy(*KEYS).agg(
        n.alias("readings"),
        (F.count_if(g < low) / n).alias("below_share"),
        (F.count_if((g >= low) & (g <= high)) / n).alias("in_range_share"),
        (F.count_if(g > high) / n).alias("above_share"),
        F.avg(g).alias("mean_glucose"),
        (F.stddev_pop(g) / F.avg(g)).alias("cv"))


def subject_activity(spark: SparkSession, base: str, n: int = 5, extra: str | None = None) -> DataFrame:
    """Per subject: meals, readings, their 0-based ranks within the cohort, and the choice."""
    meals = load(spark, base, "food_log").distinct().groupBy(*KEYS).agg(F.count("*").alias("meals"))
    reads = (readings(spark, base).where(F.col("glucose").isNotNull())
             .groupBy(*KEYS).agg(F.count("*").alias("readings")))
    subjects = (load(spark, base, "glucose_log", *KEYS).unionByName(load(spark, base, "food_log", *KEYS))
                .distinct())
    t = (subjects.join(meals, KEYS, "left").join(reads, KEYS, "left")
                 .fillna(0, ["meals", "readings"]))
    t = t.select("*", profile.rank_positions(t, ["cohort"], "subject", "meals", "meal_pos"),
                 profile.rank_positions(t, ["cohort"], "subject", "readings", "reading_pos"))
    t = t.withColumn("rank_sum", (F.col("meal_pos") + F.col("reading_pos")).cast("int"))
    top = F.row_number().over(Window.partitionBy("cohort").orderBy(F.col("rank_sum").desc(), F.col("subject")))
    chosen = top <= n
    if extra is not None:
        chosen = chosen | (F.col("subject") == extra)
    return t.select(*KEYS, F.col("meals").cast("bigint"), F.col("readings").cast("bigint"),
                    "meal_pos", "reading_pos", "rank_sum", chosen.alias("chosen"))


def choose_subjects(spark: SparkSession, base: str, n: int = 5, extra: str | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Selection job: rank subjects per cohort and export the chosen subjects' repaired diaries."""
    table = cut_lineage(subject_activity(spark, base, n, extra), "subject_choice")
    chosen = table.where("chosen").select(*KEYS)
    out = out_dir or output_path(spark, "diaries", "chosen")
    io.export_entities(readings(spark, base), chosen, KEYS, posixpath.join(out, "glucose"))
    io.export_entities(food_repair(spark, base), chosen, KEYS, posixpath.join(out, "food"))
    return table


def mean_meal_time(spark: SparkSession, base: str) -> DataFrame:
    """Typical clock time of each meal code, subjects weighing equally."""
    r = (readings(spark, base).where((F.col("cohort") == "healthy_subset") & F.col("reading_ts").isNotNull()
                                     & F.col("type").isin(*MEAL_CODES)))
    per_subject = r.groupBy("subject", "type").agg(F.avg(minute_of_day(F.col("reading_ts"))).alias("m"))
    per_type = per_subject.groupBy("type").agg(F.count("*").alias("subjects"), F.avg("m").alias("mean_minute"))
    return per_type.withColumn("clock", clock_text(F.bround("mean_minute", 0)))


def hourly_glucose_profile(spark: SparkSession, base: str) -> DataFrame:
    """Mean glucose per hour of day: per subject first, then over each cohort's subjects."""
    r = readings(spark, base).where(F.col("reading_ts").isNotNull() & F.col("glucose").isNotNull())
    per_subject = r.groupBy(*KEYS, F.hour("reading_ts").alias("hour")).agg(F.avg("glucose").alias("g"))
    return per_subject.groupBy("cohort", "hour").agg(F.count("*").alias("subjects"),
                                                     F.avg("g").alias("mean_glucose"))


def glucose_box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per subject box-plot numbers of glucose."""
    return profile.box_stats(readings(spark, base), KEYS, "glucose")


def daily_glucose_by_code(spark: SparkSession, base: str) -> DataFrame:
    """Subject-by-day table, one column per meal code holding that day's first reading of it."""
    r = (readings(spark, base).where(F.col("reading_ts").isNotNull() & F.col("glucose").isNotNull()
                                     & F.col("type").isin(*MEAL_CODES))
         .withColumn("day", F.to_date("reading_ts")))
    first = F.min_by("glucose", F.struct("reading_ts", "glucose"))
    return r.groupBy(*KEYS, "day").pivot("type", MEAL_CODES).agg(first).select(*KEYS, "day", *MEAL_CODES)


def cgm_series(spark: SparkSession, base: str) -> DataFrame:
    return readings(spark, base).where((F.col("type") == "cgm") & F.col("reading_ts").isNotNull()
                                       & F.col("glucose").isNotNull())


def glucose_smoothing(spark: SparkSession, base: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Centred 15 and 30 point means, the 2x4 weighted mean and the 0.9 EMA per subject.

    Readings are numbered within each subject without a per-subject task
    (:func:`strata.operators.relational.positions`), then cut into padded
    blocks so every window runs on a bounded slice of a series.
    """
    s = cgm_series(spark, base).select(*KEYS, "reading_ts", "glucose")
    s = positions(s, KEYS, [F.col("reading_ts"), F.col("glucose")])
    alpha = 0.9
    blocks = block_series(s, KEYS, "position", reach_back=max(14, ema_depth(alpha)), reach_ahead=15,
                          block_rows=block_rows)
    keys, order = [*KEYS, "_blk"], [F.col("position")]
    smoothed = blocks.select(*KEYS, "reading_ts", "glucose", "_own",
                             centered_mean(keys, order, "glucose", 15).alias("c15"),
                             centered_mean(keys, order, "glucose", 30).alias("c30"),
                             centered_weighted_mean(keys, order, "glucose").alias("w2x4"),
                             ema(keys, order, "glucose", alpha).alias("ema"))
    return smoothed.where("_own").drop("_own")


def glucose_trend(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares line of glucose against hours since the study start, per subject."""
    r = readings(spark, base).select(*KEYS, hours_since(F.col("reading_ts"), STUDY_START).alias("t"), "glucose")
    return linear_trend(r, KEYS, "t", "glucose")


# ---------------------------------------------------------------- grid, features and the classifier

def shifted_readings(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """(readings moved onto the study calendar, per-subject day shift)."""
    r = raw_readings(spark, base).where(F.col("reading_ts").isNotNull())
    start = ntz(STUDY_START)
    first = r.groupBy(*KEYS).agg(F.min("reading_ts").alias("_first"))
    behind = F.timestamp_diff("MICROSECOND", F.col("_first"), start)
    shift = first.select(*KEYS, F.when(behind > 0, F.ceil(behind / 86_400_000_000)).otherwise(F.lit(0))
                         .cast("int").alias("shift_days"))
    moved = (r.join(shift, KEYS)
              .withColumn("reading_ts", F.timestamp_add("DAY", F.col("shift_days"), F.col("reading_ts"))))
    return moved, shift


def hourly_grid(spark: SparkSession, base: str) -> DataFrame:
    moved, _ = shifted_readings(spark, base)
    start, end = ntz(STUDY_START), ntz(GRID_END)
    hours = (moved.where(F.col("glucose").isNotNull())
                  .withColumn("hour_start", floor_time(F.col("reading_ts"), 3600))
                  .where(F.col("hour_start").between(start, end))
                  .groupBy(*KEYS, "hour_start").agg(F.avg("glucose").alias("hour_mean")))
    subjects = load(spark, base, "glucose_log", *KEYS).distinct()
    grid = subjects.select(*KEYS, F.explode(F.sequence(start, end, F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    return grid.join(hours, [*KEYS, "hour_start"], "left")


def glucose_hourly_grid(spark: SparkSession, base: str) -> DataFrame:
    """Hourly mean glucose of every subject on the shared 97-hour study calendar."""
    return hourly_grid(spark, base)


def window_features(grid: DataFrame, hours: int) -> DataFrame:
    start = ntz(STUDY_START)
    idx = F.floor(hours_since(F.col("hour_start"), STUDY_START) / hours).cast("int")
    b = (grid.where(F.col("hour_mean").isNotNull())
             .withColumn("bucket_start", F.timestamp_add("HOUR", idx * hours, start)))
    g = b.groupBy(*KEYS, "bucket_start").agg(
        F.avg("hour_mean").alias("mean"), F.min("hour_mean").alias("min"), F.max("hour_mean").alias("max"),
        F.coalesce(F.stddev_samp("hour_mean"), F.lit(0.0)).alias("std"))
    return g.select(*KEYS, "bucket_start", F.dayofmonth("bucket_start").alias("day"), "mean", "min", "max", "std",
                    (F.col("max") - F.col("min")).alias("range"),
                    F.when(F.col("cohort") == "diabetes_subset", 1).otherwise(0).alias("label"))


def glucose_window_features(spark: SparkSession, base: str) -> DataFrame:
    """Six-hour feature rows per subject from the hourly grid, with the cohort label."""
    return window_features(hourly_grid(spark, base), 6)


FEATURES = ["mean", "min", "max", "std", "range"]


def cohort_glucose_contrast(spark: SparkSession, base: str) -> DataFrame:
    """Mean of each six-hour glucose feature, one row per feature and one column per cohort.

    Every window weighs the same, whosever it is. A cohort without windows has NULLs.
    """
    side = lambda name, label: F.avg(F.when(F.col("label") == label, F.col(name)))
    means = [F.struct(F.lit(name).alias("measure"), side(name, 1).alias("diabetes"), side(name, 0).alias("healthy")) for name in FEATURES]
    return glucose_window_features(spark, base).agg(F.array(*means).alias("rows")).select(F.inline("rows"))


def holdout_split(feats: DataFrame, held_out: DataFrame, day: int = 4) -> tuple[DataFrame, DataFrame]:
    """(train, test): test rows are those of ``day`` and those of the subjects, told by cohort and subject, in ``held_out``."""
    marked = feats.join(held_out.select(*KEYS, F.lit(True).alias("_held")).distinct(), KEYS, "left")
    is_test = (F.col("day") == day) | F.col("_held").isNotNull()
    return marked.where(~is_test).drop("_held"), marked.where(is_test).drop("_held")


def _forest_run(feats: DataFrame, held_out: DataFrame, seed: int) -> tuple[DataFrame, float, float]:
    train, test = holdout_split(feats, held_out)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        RandomForestClassifier(labelCol="label", numTrees=100, featureSubsetStrategy="sqrt", maxDepth=30,
                               seed=seed)])
    folds = stratified_folds(train, "label", 5, seed)
    acc = MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy")

    def fold_score(f: int):
        held = folds.where(F.col("_fold") == f).drop("_fold")
        if not held.limit(1).count():
            return None
        fit = model.fit(folds.where(F.col("_fold") != f).drop("_fold"))
        return acc.evaluate(fit.transform(held))

    # The fold fits are independent Spark jobs, run side by side.
    outcomes = run_concurrently([lambda: model.fit(train)] + [lambda f=f: fold_score(f) for f in range(5)])
    final = outcomes[0]
    cv_scores = [s for s in outcomes[1:] if s is not None]
    pred = final.transform(test)
    test_acc = acc.evaluate(pred) if test.limit(1).count() else float("nan")
    cv_acc = sum(cv_scores) / len(cv_scores) if cv_scores else float("nan")
    return confusion_matrix(pred), cv_acc, test_acc


@tidy
def cohort_classifier(spark: SparkSession, base: str, held_out: list[tuple[str, str]] | None = None, seed: int = 1,
                      out_dir: str | None = None) -> DataFrame:
    """Model job: a 100-tree forest tells cohorts apart from glucose window features.

    Test rows are day 4 plus the held-out subjects, given as (cohort, subject)
    (default: those whose clocks were shifted onto the study calendar); the rest train.
    Both the 6-hour and the 1-day feature sets are fitted, each model
    scoring its own test rows; stratified 5-fold accuracy on the training
    rows and test accuracy of both are written as a metrics table. Returns
    the 6-hour model's test confusion counts.
    """
    grid = cut_lineage(hourly_grid(spark, base), "hourly_grid")
    if held_out is None:
        _, shift = shifted_readings(spark, base)
        held = shift.where(F.col("shift_days") > 0)
    else:
        held = spark.createDataFrame(held_out, "cohort string, subject string")

    def run(hours: int, name: str):
        feats = cut_lineage(window_features(grid, hours), f"features_{name}")
        conf, cv_acc, test_acc = _forest_run(feats, held, seed)
        return name, float(cv_acc), float(test_acc), cut_lineage(conf, f"confusion_{name}")

    # Both bucket sizes are independent model runs, submitted side by side.
    runs = run_concurrently([lambda: run(6, "6h"), lambda: run(24, "1d")])
    metrics = [r[:3] for r in runs]
    result = runs[0][3]
    out = out_dir or output_path(spark, "diaries", "cohort_classifier")
    io.write_parquet(spark.createDataFrame(metrics, "buckets string, cv_accuracy double, test_accuracy double"),
                     posixpath.join(out, "metrics"))
    io.write_parquet(result, posixpath.join(out, "confusion_6h"))
    return spark.read.parquet(posixpath.join(out, "confusion_6h"))


# ---------------------------------------------------------------- meals between readings

def encoded_meals(spark: SparkSession, base: str) -> DataFrame:
    """Repaired meals with a time, balance and quality encoded, NULLs filled by the subject's mean."""
    m = (food_repair(spark, base).where(F.col("meal_ts").isNotNull())
         .select(*KEYS, "meal_ts", F.col("calories").cast("double").alias("calories"),
                 _code(F.col("balance"), BALANCE_CODES).cast("double").alias("balance"),
                 _code(F.col("quality"), QUALITY_CODES).cast("double").alias("quality")))
    means = m.groupBy(*KEYS).agg(*[F.avg(c).alias(f"_m_{c}") for c in ("calories", "balance", "quality")])
    return m.join(means, KEYS).select(*KEYS, "meal_ts", *[F.coalesce(F.col(c), F.col(f"_m_{c}")).alias(c)
                                                          for c in ("calories", "balance", "quality")])


def meal_effect_rows(spark: SparkSession, base: str) -> DataFrame:
    """After-meal readings with the prior reading and the meals strictly between the two.

    Reading times and meals form one timeline per subject, numbered by the
    skew-safe :func:`strata.operators.relational.positions` (a reading sorts
    before a meal at the same time). Consecutive reading times j and j+1
    bound a run of timeline positions; expanding each run gives exactly one
    row per meal inside it, which then joins the meals on (subject,
    position). Every step is a grouped aggregation or an equi-join on fine
    keys, so no subject's timeline is gathered into one task.
    """
    return meal_effect_frame(raw_readings(spark, base), encoded_meals(spark, base))


def meal_effect_frame(readings_df: DataFrame, meals: DataFrame) -> DataFrame:
    """:func:`meal_effect_rows` over given readings (cohort, subject, reading_ts, glucose, type)
    and encoded meals (cohort, subject, meal_ts, calories, balance, quality)."""
    r = readings_df.where(F.col("reading_ts").isNotNull() & F.col("glucose").isNotNull())
    times = r.groupBy(*KEYS, "reading_ts").agg(F.max("glucose").alias("_g"))
    values = ["calories", "balance", "quality"]
    events = (times.select(*KEYS, F.col("reading_ts").alias("ts"), F.lit(0).alias("kind"),
                           *[F.lit(None).cast("double").alias(c) for c in values])
              .unionByName(meals.select(*KEYS, F.col("meal_ts").alias("ts"), F.lit(1).alias("kind"), *values)))
    timeline = positions(events, KEYS, [F.col("ts"), F.col("kind")] + [F.col(c) for c in values], "_at")
    stops = timeline.where(F.col("kind") == 0).select(*KEYS, "ts", "_at")
    order = positions(times.select(*KEYS, F.col("reading_ts").alias("ts"), "_g"), KEYS, [F.col("ts")], "_j")
    prior = order.join(stops, [*KEYS, "ts"]).select(*KEYS, F.col("_j"), F.col("ts").alias("prior_ts"),
                                                    F.col("_g").alias("glucose_before"), F.col("_at").alias("_a0"))
    after = order.join(stops, [*KEYS, "ts"]).select(*KEYS, (F.col("_j") - 1).alias("_j"),
                                                    F.col("ts").alias("reading_ts"), F.col("_at").alias("_a1"))
    gaps = prior.join(after, [*KEYS, "_j"])
    slots = gaps.where(F.col("_a1") - F.col("_a0") > 1).select(
        *KEYS, "prior_ts", "reading_ts", F.explode(F.sequence(F.col("_a0") + 1, F.col("_a1") - 1)).alias("_at"))
    inside = (slots.join(timeline.where(F.col("kind") == 1).select(*KEYS, "_at", "ts", *values), [*KEYS, "_at"])
                   .where(F.col("ts") > F.col("prior_ts")))
    sums = inside.groupBy(*KEYS, "reading_ts").agg(
        F.sum("calories").alias("calories"), F.avg("balance").alias("mean_balance"),
        F.avg("quality").alias("mean_quality"))
    closing = r.where(F.col("type").startswith("A")).select(*KEYS, "reading_ts", F.col("glucose").alias("glucose_after"),
                                                            "type")
    meal = F.substring("type", 2, 1)
    return (closing.join(gaps.select(*KEYS, "reading_ts", "glucose_before"), [*KEYS, "reading_ts"])
                   .join(sums, [*KEYS, "reading_ts"])
                   .select(*KEYS, "reading_ts", "glucose_after", "glucose_before", "calories", "mean_balance",
                           "mean_quality", meal.alias("meal"),
                           *[(meal == x).cast("int").alias(f"meal_{x}") for x in ("B", "L", "D")]))


def meal_effect_features(spark: SparkSession, base: str) -> DataFrame:
    """For each after-meal reading: prior reading and the meals strictly between."""
    return meal_effect_rows(spark, base)


REGRESSION_FEATURES = ["glucose_before", "calories", "mean_balance", "mean_quality", "meal_B", "meal_L", "meal_D"]


def fill_unknown(rows: DataFrame, known: DataFrame, features: list[str]) -> DataFrame:
    """NULL features of ``rows`` set to their mean over ``known``, or 0 where that has none."""
    means = known.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in features]).first()
    return rows.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(means[c])) for c in features})


@tidy
def meal_effect_regression(spark: SparkSession, base: str, seed: int = 1, boost_rounds: int = 1000,
                           out_dir: str | None = None) -> DataFrame:
    """Model job: forest and boosted trees predict the after-meal reading.

    A row is a test row when a seeded hash of its key falls in the lowest
    20%, independent of partitioning. Each model is cross-validated with 5
    hash folds on the training rows and refitted on all training rows; all
    twelve fits are independent Spark jobs submitted side by side, since a
    boosted model's rounds are sequential. Test errors (MAPE, MSE, RMSE, MAE)
    are returned and the cross-validated errors are written beside them.

    A feature can be unknown, as when none of a subject's meals has a
    balance; it then takes the feature's mean over the rows that the model is
    fitted on, or 0 if it is never known there.
    """
    rows = cut_lineage(meal_effect_rows(spark, base), "meal_effect_rows")
    key = [*KEYS, "reading_ts", "glucose_after"]
    train, test = hash_split(rows.withColumn("_fold", hash_folds(key, 5, seed + 1)), key, 0.2, seed)
    assembler = VectorAssembler(inputCols=REGRESSION_FEATURES, outputCol="features")
    models = {
        "forest": RandomForestRegressor(labelCol="glucose_after", numTrees=100, featureSubsetStrategy="all",
                                        maxDepth=30, seed=seed),
        "boosted": GBTRegressor(labelCol="glucose_after", maxIter=boost_rounds, maxDepth=7, stepSize=0.1,
                                subsamplingRate=0.7, featureSubsetStrategy="0.8", seed=seed),
    }

    def fit(name: str, fold: int | None):
        part = train if fold is None else train.where(F.col("_fold") != fold)
        held = test if fold is None else train.where(F.col("_fold") == fold)
        if not part.limit(1).count() or not held.limit(1).count():
            return name, fold, None
        model = Pipeline(stages=[assembler, models[name]]).fit(fill_unknown(part, part, REGRESSION_FEATURES))
        errors = regression_errors(model.transform(fill_unknown(held, part, REGRESSION_FEATURES)), "glucose_after", name=name)
        return name, fold, cut_lineage(errors, f"errors_{name}_{fold}")

    jobs = [(name, fold) for name in models for fold in (None, 0, 1, 2, 3, 4)]
    done = run_concurrently([lambda j=j: fit(*j) for j in jobs])
    results = spark.createDataFrame([], "model string, n_test bigint, mape double, mse double, rmse double, mae double")
    cv = []
    for name, fold, errs in done:
        if errs is None:
            if fold is None:
                results = results.unionByName(spark.createDataFrame(
                    [(name, 0, None, None, None, None)], results.schema))
            continue
        if fold is None:
            results = results.unionByName(errs)
        else:
            cv.append(errs.withColumn("fold", F.lit(fold + 1)))
    out = out_dir or output_path(spark, "diaries", "meal_effect_regression")
    io.write_parquet(results, posixpath.join(out, "test_errors"))
    if cv:
        folds = cv[0]
        for c in cv[1:]:
            folds = folds.unionByName(c)
        io.write_parquet(folds.groupBy("model").agg(F.avg("rmse").alias("cv_rmse"), F.avg("mae").alias("cv_mae")),
                         posixpath.join(out, "cv"))
    return spark.read.parquet(posixpath.join(out, "test_errors"))
