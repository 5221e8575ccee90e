"""DuckDB SQL stating what the diary queries return, where SQL can state it; the tests compare."""

_READINGS = r"""
WITH g AS (
  SELECT cohort, subject, type,
         CASE WHEN date IS NOT NULL AND time IS NOT NULL
                   AND regexp_full_match(date || ' ' || time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(date || ' ' || time AS TIMESTAMP) END AS reading_ts,
         TRY_CAST(replace(trim(glucose), ':', '.') AS DOUBLE) AS glucose
  FROM glucose_log),
readings AS (SELECT DISTINCT cohort, subject, reading_ts, glucose, type FROM g)
"""

DIARY_REPAIR_SQL = _READINGS + "SELECT * FROM readings"

FOOD_REPAIR_SQL = r"""
WITH f AS (
  SELECT cohort, subject,
         nullif(date, 'No information') AS date, nullif(time, 'No information') AS time,
         nullif(description, 'No information') AS description,
         trim(nullif(calories, 'No information')) AS cal,
         CASE WHEN balance = '8 Balance""' THEN 'Balance' ELSE nullif(balance, 'No information') END AS balance,
         nullif(quality, 'No information') AS quality
  FROM food_log),
r AS (
  SELECT cohort, subject,
         CASE WHEN date IS NOT NULL AND time IS NOT NULL
                   AND regexp_full_match(date || ' ' || time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(date || ' ' || time AS TIMESTAMP) END AS meal_ts,
         CASE WHEN cal IS NOT NULL AND NOT regexp_full_match(cal, '[0-9]+') AND description IS NULL
                   AND cal NOT IN ('Balance', 'Unbalance', 'Good quality', 'Medium quality', 'Low quality')
              THEN cal ELSE description END AS description,
         CASE WHEN regexp_full_match(cal, '[0-9]+') THEN TRY_CAST(cal AS INTEGER) END AS calories,
         CASE WHEN cal IN ('Balance', 'Unbalance') THEN cal ELSE balance END AS balance,
         CASE WHEN cal IN ('Good quality', 'Medium quality', 'Low quality') THEN cal ELSE quality END AS quality
  FROM f)
SELECT DISTINCT * FROM r
"""

DIARY_TYPE_AUDIT_SQL = r"""
WITH a AS (
  SELECT 'glucose_log' AS table_name, cohort, subject, 'glucose' AS column_name, count(glucose) AS non_null,
         count_if(regexp_full_match(trim(glucose), '[+-]?[0-9]+(\.[0-9]+)?')) AS numeric
  FROM glucose_log GROUP BY cohort, subject
  UNION ALL
  SELECT 'food_log', cohort, subject, 'calories', count(calories),
         count_if(regexp_full_match(trim(calories), '[+-]?[0-9]+(\.[0-9]+)?'))
  FROM food_log GROUP BY cohort, subject)
SELECT *, CASE WHEN numeric = non_null THEN 'double' ELSE 'string' END AS inferred_type FROM a
"""

DIARY_VALUE_DOMAINS_SQL = """
SELECT DISTINCT 'balance' AS column_name, balance AS value FROM food_log
UNION
SELECT DISTINCT 'quality', quality FROM food_log
"""

SUBJECT_GLUCOSE_SUMMARY_SQL = _READINGS + """
SELECT cohort, subject, coalesce(sum(glucose), 0.0) AS total, count(glucose) AS non_null, count(*) AS rows,
       avg(glucose) AS mean, stddev_pop(glucose) AS std_pop, count_if(type = 'manual') AS manual
FROM readings GROUP BY cohort, subject
"""

MEAN_MEAL_TIME_SQL = _READINGS + """
, per AS (
  SELECT subject, type, avg(hour(reading_ts) * 60 + minute(reading_ts)) AS m FROM readings
  WHERE cohort = 'healthy_subset' AND reading_ts IS NOT NULL AND type IN ('BB', 'AB', 'BL', 'AL', 'BD', 'AD')
  GROUP BY subject, type),
t AS (SELECT type, count(*) AS subjects, avg(m) AS mean_minute FROM per GROUP BY type)
SELECT type, subjects, mean_minute,
       printf('%02d:%02d:00', CAST(floor(round_even(mean_minute, 0) / 60) AS INTEGER),
              CAST(round_even(mean_minute, 0) AS INTEGER) % 60) AS clock
FROM t
"""

HOURLY_GLUCOSE_PROFILE_SQL = _READINGS + """
, per AS (SELECT cohort, subject, hour(reading_ts) AS hour, avg(glucose) AS g FROM readings
          WHERE reading_ts IS NOT NULL AND glucose IS NOT NULL GROUP BY ALL)
SELECT cohort, CAST(hour AS INTEGER) AS hour, count(*) AS subjects, avg(g) AS mean_glucose FROM per GROUP BY ALL
"""

GLUCOSE_BOX_STATS_SQL = _READINGS + """
, q AS (SELECT cohort, subject, quantile_cont(glucose, 0.25) AS q1, quantile_cont(glucose, 0.5) AS median,
               quantile_cont(glucose, 0.75) AS q3
        FROM readings WHERE glucose IS NOT NULL GROUP BY ALL)
SELECT q.cohort, q.subject, q1, median, q3,
       min(glucose) FILTER (WHERE glucose >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(glucose) FILTER (WHERE glucose <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count_if(glucose < q1 - 1.5 * (q3 - q1) OR glucose > q3 + 1.5 * (q3 - q1)) AS outliers
FROM readings r JOIN q USING (cohort, subject) WHERE glucose IS NOT NULL
GROUP BY q.cohort, q.subject, q1, median, q3
"""

DAILY_GLUCOSE_BY_CODE_SQL = _READINGS + """
, r AS (SELECT *, CAST(reading_ts AS DATE) AS day FROM readings
        WHERE reading_ts IS NOT NULL AND glucose IS NOT NULL AND type IN ('BB', 'AB', 'BL', 'AL', 'BD', 'AD'))
SELECT cohort, subject, day,
""" + ",\n".join(
    f"       first(glucose ORDER BY reading_ts, glucose) FILTER (WHERE type = '{c}') AS {c}"
    for c in ("BB", "AB", "BL", "AL", "BD", "AD")) + """
FROM r GROUP BY cohort, subject, day
"""

GLUCOSE_TREND_SQL = _READINGS + """
, p AS (SELECT cohort, subject, glucose,
               date_diff('microsecond', TIMESTAMP '2014-10-01 00:00:00', reading_ts) / 3.6e9 AS t
        FROM readings WHERE reading_ts IS NOT NULL AND glucose IS NOT NULL)
SELECT cohort, subject, count(*) AS n,
       CASE WHEN min(t) < max(t) THEN regr_slope(glucose, t) END AS slope,
       CASE WHEN min(t) < max(t) THEN regr_intercept(glucose, t) END AS intercept
FROM p GROUP BY cohort, subject
"""

_GRID = r"""
WITH g AS (
  SELECT cohort, subject,
         CASE WHEN date IS NOT NULL AND time IS NOT NULL
                   AND regexp_full_match(date || ' ' || time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(date || ' ' || time AS TIMESTAMP) END AS reading_ts,
         TRY_CAST(replace(trim(glucose), ':', '.') AS DOUBLE) AS glucose
  FROM (SELECT DISTINCT * FROM glucose_log)),
v AS (SELECT * FROM g WHERE reading_ts IS NOT NULL),
sh AS (SELECT cohort, subject,
              CASE WHEN min(reading_ts) < TIMESTAMP '2014-10-01'
                   THEN CAST(ceil(date_diff('microsecond', min(reading_ts), TIMESTAMP '2014-10-01') / 86400e6) AS INTEGER)
                   ELSE 0 END AS d
       FROM v GROUP BY ALL),
m AS (SELECT v.cohort, v.subject, v.reading_ts + to_days(sh.d) AS ts, v.glucose FROM v JOIN sh USING (cohort, subject)),
h AS (SELECT cohort, subject, date_trunc('hour', ts) AS hour_start, avg(glucose) AS hour_mean FROM m
      WHERE glucose IS NOT NULL GROUP BY ALL),
grid AS (SELECT s.cohort, s.subject, unnest(generate_series(TIMESTAMP '2014-10-01', TIMESTAMP '2014-10-05',
                                                             INTERVAL 1 HOUR)) AS hour_start
         FROM (SELECT DISTINCT cohort, subject FROM glucose_log) s),
hourly AS (SELECT grid.cohort, grid.subject, grid.hour_start, h.hour_mean
           FROM grid LEFT JOIN h USING (cohort, subject, hour_start))
"""

GLUCOSE_HOURLY_GRID_SQL = _GRID + "SELECT * FROM hourly"

GLUCOSE_WINDOW_FEATURES_SQL = _GRID + """
, b AS (SELECT *, TIMESTAMP '2014-10-01' + to_hours(CAST(6 * floor(
            date_diff('hour', TIMESTAMP '2014-10-01', hour_start) / 6) AS BIGINT)) AS bucket_start
        FROM hourly WHERE hour_mean IS NOT NULL)
SELECT cohort, subject, bucket_start, CAST(day(bucket_start) AS INTEGER) AS day, avg(hour_mean) AS mean,
       min(hour_mean) AS min, max(hour_mean) AS max, coalesce(stddev_samp(hour_mean), 0.0) AS std,
       max(hour_mean) - min(hour_mean) AS range,
       CASE WHEN cohort = 'diabetes_subset' THEN 1 ELSE 0 END AS label
FROM b GROUP BY cohort, subject, bucket_start
"""

GLUCOSE_SMOOTHING_CENTRED_SQL = _READINGS + """
, s AS (SELECT cohort, subject, reading_ts, glucose FROM readings
        WHERE type = 'cgm' AND reading_ts IS NOT NULL AND glucose IS NOT NULL),
w AS (SELECT *,
        CASE WHEN count(*) OVER (PARTITION BY cohort, subject ORDER BY reading_ts, glucose
                                 ROWS BETWEEN 7 PRECEDING AND 7 FOLLOWING) = 15
             THEN avg(glucose) OVER (PARTITION BY cohort, subject ORDER BY reading_ts, glucose
                                     ROWS BETWEEN 7 PRECEDING AND 7 FOLLOWING) END AS c15,
        CASE WHEN count(*) OVER (PARTITION BY cohort, subject ORDER BY reading_ts, glucose
                                 ROWS BETWEEN 14 PRECEDING AND 15 FOLLOWING) = 30
             THEN avg(glucose) OVER (PARTITION BY cohort, subject ORDER BY reading_ts, glucose
                                     ROWS BETWEEN 14 PRECEDING AND 15 FOLLOWING) END AS c30,
        (lag(glucose, 2) OVER o + 2 * lag(glucose, 1) OVER o + 2 * glucose + 2 * lead(glucose, 1) OVER o
         + lead(glucose, 2) OVER o) / 8 AS w2x4
      FROM s WINDOW o AS (PARTITION BY cohort, subject ORDER BY reading_ts, glucose))
SELECT cohort, subject, reading_ts, glucose, c15, c30, w2x4 FROM w
"""

GLUCOSE_TIME_IN_RANGE_SQL = _READINGS + """
SELECT cohort, subject, count(*) AS readings,
       count_if(glucose < 3.9) / count(*) AS below_share,
       count_if(glucose >= 3.9 AND glucose <= 10.0) / count(*) AS in_range_share,
       count_if(glucose > 10.0) / count(*) AS above_share,
       avg(glucose) AS mean_glucose, stddev_pop(glucose) / avg(glucose) AS cv
FROM readings WHERE type = 'cgm' AND glucose IS NOT NULL GROUP BY cohort, subject
"""

COHORT_GLUCOSE_CONTRAST_SQL = "WITH f AS (" + GLUCOSE_WINDOW_FEATURES_SQL + ")" + " UNION ALL ".join(
    f"""
SELECT '{m}' AS measure, avg("{m}") FILTER (label = 1) AS diabetes, avg("{m}") FILTER (label = 0) AS healthy FROM f"""
    for m in ("mean", "min", "max", "std", "range"))
