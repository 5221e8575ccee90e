import pytest
from pyspark.sql import functions as F

from strata.plans import diaries, diaries_sql
from strata.operators.windows import centered_mean, ema
from tests.conftest import odd_dir, sf_dir
from tests.oracle import assert_matches, duck

CASES = [
    (diaries.diary_repair, diaries_sql.DIARY_REPAIR_SQL),
    (diaries.food_repair, diaries_sql.FOOD_REPAIR_SQL),
    (diaries.diary_type_audit, diaries_sql.DIARY_TYPE_AUDIT_SQL),
    (diaries.diary_value_domains, diaries_sql.DIARY_VALUE_DOMAINS_SQL),
    (diaries.subject_glucose_summary, diaries_sql.SUBJECT_GLUCOSE_SUMMARY_SQL),
    (diaries.glucose_time_in_range, diaries_sql.GLUCOSE_TIME_IN_RANGE_SQL),
    (diaries.mean_meal_time, diaries_sql.MEAN_MEAL_TIME_SQL),
    (diaries.hourly_glucose_profile, diaries_sql.HOURLY_GLUCOSE_PROFILE_SQL),
    (diaries.glucose_box_stats, diaries_sql.GLUCOSE_BOX_STATS_SQL),
    (diaries.daily_glucose_by_code, diaries_sql.DAILY_GLUCOSE_BY_CODE_SQL),
    (diaries.glucose_trend, diaries_sql.GLUCOSE_TREND_SQL),
    (diaries.glucose_hourly_grid, diaries_sql.GLUCOSE_HOURLY_GRID_SQL),
    (diaries.glucose_window_features, diaries_sql.GLUCOSE_WINDOW_FEATURES_SQL),
    (diaries.cohort_glucose_contrast, diaries_sql.COHORT_GLUCOSE_CONTRAST_SQL),
]


@pytest.mark.parametrize("base", [sf_dir("0.01"), odd_dir(), sf_dir("0.1")], ids=["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, base, query, sql):
    assert_matches(query(spark, base), duck(base), sql)


@pytest.mark.parametrize("base", [sf_dir("0.1"), odd_dir()], ids=["sf0.1", "odd"])
def test_smoothing_matches_sql_and_recursion(spark, base):
    got = diaries.glucose_smoothing(spark, base)
    assert_matches(got.drop("ema"), duck(base), diaries_sql.GLUCOSE_SMOOTHING_CENTRED_SQL)
    series = {}
    for r in got.collect():
        series.setdefault((r.cohort, r.subject), []).append(r)
    for rows in series.values():
        rows.sort(key=lambda r: (r.reading_ts, r.glucose))
        e = None
        for r in rows:
            e = r.glucose if e is None else 0.9 * r.glucose + 0.1 * e
            assert abs(r.ema - e) < 1e-9


def test_window_examples(spark):
    df = spark.createDataFrame([("a", i, float(i)) for i in range(1, 7)], "k string, i int, x double")
    order = [F.col("i")]
    got = [r.c for r in df.select("i", centered_mean(["k"], order, "x", 4).alias("c")).orderBy("i").collect()]
    assert got == [None, 2.5, 3.5, 4.5, None, None]
    e = [r.e for r in spark.createDataFrame([("a", 1, 10.0), ("a", 2, 20.0), ("a", 3, 30.0)], "k string, i int, x double")
         .select("i", ema(["k"], order, "x", 0.9).alias("e")).orderBy("i").collect()]
    assert [round(v, 9) for v in e] == [10.0, 19.0, 28.9]


def test_food_repair_rules(spark):
    # Made-up diary rows for the test, with the sentinel and misplaced text.
    raw = spark.createDataFrame([
        ("c", "s", "2014-10-01", "08:00:00", None, None, "Balance", "No information", "Good quality"),
        ("c", "s", "2014-10-01", "09:00:00", None, None, "Good quality", '8 Balance""', None),
        ("c", "s", None, None, None, None, "pancakes", "Unbalance", "Low quality"),
        ("c", "s", None, None, None, "soup", "12.5", None, None),
        ("c", "s", "2014-10-01", "10:00:00", None, "toast", " 350 ", "Balance", "Low quality"),
    ], "cohort string, subject string, date string, time string, picture string, description string, "
       "calories string, balance string, quality string")
    got = sorted([tuple(r) for r in diaries.repair_food(raw).collect()], key=str)
    assert ("c", "s", None, "pancakes", None, "Unbalance", "Low quality") in got
    assert ("c", "s", None, "soup", None, None, None) in got
    by_cal = {r[3]: r for r in got}
    assert by_cal["toast"][4] == 350
    assert any(r[5] == "Balance" and r[6] == "Good quality" for r in got)
    assert any(r[5] == "Balance" and r[6] == "Good quality" and r[2] is not None and r[2].hour == 8 for r in got)


def test_subject_choice_and_meal_features_run(spark):
    for base in (odd_dir(), sf_dir("0.1")):
        t = diaries.subject_activity(spark, base).collect()
        assert len({(r.cohort, r.subject) for r in t}) == len(t)
        for r in diaries.meal_effect_features(spark, base).collect():
            assert r.glucose_before is not None and r.meal in ("B", "L", "D")


def _brute_meal_effects(readings, meals):
    out = []
    for (c, s) in {(r[0], r[1]) for r in readings}:
        rs = [r for r in readings if (r[0], r[1]) == (c, s) and r[2] is not None and r[3] is not None]
        times = sorted({r[2] for r in rs})
        best = {t: max(r[3] for r in rs if r[2] == t) for t in times}
        for r in rs:
            if not r[4].startswith("A"):
                continue
            earlier = [t for t in times if t < r[2]]
            if not earlier:
                continue
            prior = earlier[-1]
            between = [m for m in meals if (m[0], m[1]) == (c, s) and prior < m[2] < r[2]]
            if not between:
                continue
            out.append((c, s, r[2], r[3], best[prior], float(sum(m[3] for m in between)),
                        sum(m[4] for m in between) / len(between), sum(m[5] for m in between) / len(between), r[4][1]))
    return sorted(out)


def test_meal_effects_match_brute_force(spark):
    import datetime as dt
    import random
    rnd = random.Random(3)
    t0 = dt.datetime(2014, 10, 1)
    # Made-up diaries for the test: readings every few minutes with repeats at the same time,
    # meals landing exactly on reading times, before the first and after the last reading.
    readings, meals = [], []
    for subj in ("a", "b"):
        for i in range(120):
            ts = t0 + dt.timedelta(minutes=7 * i + rnd.choice([0, 0, 3]))
            kind = rnd.choice(["BB", "AB", "BL", "AL", "BD", "AD", "cgm"])
            readings.append(("h", subj, ts, float(rnd.randint(40, 120)) / 10, kind))
            if rnd.random() < 0.15:
                readings.append(("h", subj, ts, float(rnd.randint(40, 120)) / 10, "AB"))
        for i in range(60):
            ts = t0 + dt.timedelta(minutes=rnd.randint(-30, 7 * 125))
            if rnd.random() < 0.2:
                ts = rnd.choice(readings)[2]
            meals.append(("h", subj, ts, float(rnd.randint(100, 900)), float(rnd.choice([0, 1])),
                          float(rnd.choice([0, 2, 3]))))
    rdf = spark.createDataFrame(readings, "cohort string, subject string, reading_ts timestamp_ntz, glucose double, type string")
    mdf = spark.createDataFrame(meals, "cohort string, subject string, meal_ts timestamp_ntz, calories double, "
                                       "balance double, quality double")
    got = sorted((r.cohort, r.subject, r.reading_ts, r.glucose_after, r.glucose_before, r.calories,
                  round(r.mean_balance, 9), round(r.mean_quality, 9), r.meal)
                 for r in diaries.meal_effect_frame(rdf, mdf).collect())
    want = [w[:6] + (round(w[6], 9), round(w[7], 9), w[8]) for w in _brute_meal_effects(readings, meals)]
    assert len(want) > 20
    assert got == want


def test_equal_subject_texts_in_two_cohorts_are_two_subjects(spark):
    rows = [(c, s, d) for c in ("diabetes_subset", "healthy_subset") for s in ("00001", "00002") for d in (1, 4)]
    train, test = diaries.holdout_split(spark.createDataFrame(rows, "cohort string, subject string, day int"),
                                        spark.createDataFrame([("healthy_subset", "00001")] * 2, "cohort string, subject string"))
    assert {tuple(r) for r in test.select("cohort", "subject", "day").collect()} == {r for r in rows if r[2] == 4 or r[:2] == ("healthy_subset", "00001")}
    assert train.count() + test.count() == len(rows)


def test_unknown_features_take_the_mean_of_training_rows(spark):
    rows = spark.createDataFrame([(None, None), (8.0, None)], "a double, b int")
    known = spark.createDataFrame([(1.0, None), (3.0, None), (None, None)], "a double, b int")
    assert [tuple(r) for r in diaries.fill_unknown(rows, known, ["a", "b"]).collect()] == [(2.0, 0.0), (8.0, 0.0)]


def test_cohort_classifier_laws(spark):
    base = sf_dir("0.1")
    conf = {(r.actual, r.predicted): r.n for r in diaries.cohort_classifier(spark, base).collect()}
    assert set(conf) == {(0, 0), (0, 1), (1, 0), (1, 1)}
    feats = diaries.glucose_window_features(spark, base)
    _, shift = diaries.shifted_readings(spark, base)
    held = {r.subject for r in shift.where("shift_days > 0").collect()}
    test = [r for r in feats.collect() if r.day == 4 or r.subject in held]
    assert sum(conf.values()) == len(test)
    for label in (0, 1):
        assert conf[(label, 0)] + conf[(label, 1)] == sum(1 for r in test if r.label == label)


def test_meal_effect_regression_laws(spark):
    import math
    base = sf_dir("0.1")
    rows = {r.model: r for r in diaries.meal_effect_regression(spark, base).collect()}
    assert set(rows) == {"forest", "boosted"}
    n_rows = diaries.meal_effect_features(spark, base).count()
    for r in rows.values():
        assert 0 < r.n_test <= n_rows
        assert abs(r.rmse - math.sqrt(r.mse)) < 1e-9 and r.mae <= r.rmse + 1e-12
    again = {r.model: r.n_test for r in diaries.meal_effect_regression(spark, base).collect()}
    assert again == {m: r.n_test for m, r in rows.items()}


def test_subject_choice_matches_brute_force(spark):
    import pyarrow.parquet as pq
    base = sf_dir("0.1")
    food = {tuple(sorted(r.items(), key=lambda kv: kv[0])) for r in pq.read_table(f"{base}/food_log.parquet").to_pylist()}
    meals = {}
    for row in food:
        d = dict(row)
        meals[(d["cohort"], d["subject"])] = meals.get((d["cohort"], d["subject"]), 0) + 1
    reads = {}
    for r in diaries.readings(spark, base).where("glucose IS NOT NULL").collect():
        reads[(r.cohort, r.subject)] = reads.get((r.cohort, r.subject), 0) + 1
    subjects = {(r["cohort"], r["subject"]) for r in pq.read_table(f"{base}/glucose_log.parquet").to_pylist()} | \
        {(dict(r)["cohort"], dict(r)["subject"]) for r in food}
    want = {}
    for cohort in {c for c, _ in subjects}:
        mine = sorted(s for c, s in subjects if c == cohort)
        mpos = {s: i for i, s in enumerate(sorted(mine, key=lambda s: (meals.get((cohort, s), 0), s)))}
        rpos = {s: i for i, s in enumerate(sorted(mine, key=lambda s: (reads.get((cohort, s), 0), s)))}
        chosen = set(sorted(mine, key=lambda s: (-(mpos[s] + rpos[s]), s))[:5])
        for s in mine:
            want[(cohort, s)] = (meals.get((cohort, s), 0), reads.get((cohort, s), 0), mpos[s], rpos[s],
                                 mpos[s] + rpos[s], s in chosen)
    got = {(r.cohort, r.subject): (r.meals, r.readings, r.meal_pos, r.reading_pos, r.rank_sum, r.chosen)
           for r in diaries.subject_activity(spark, base).collect()}
    assert got == want


def test_unknown_features_take_the_mean(spark):
    rows = spark.createDataFrame([(1, 2.0, None), (2, None, None), (3, 4.0, None)], "id int, a double, b double")
    assert [tuple(r) for r in diaries.fill_unknown(rows, rows, ["a", "b"]).orderBy("id").collect()] == [(1, 2.0, 0.0), (2, 3.0, 0.0), (3, 4.0, 0.0)]
