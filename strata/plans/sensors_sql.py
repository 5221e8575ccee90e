"""DuckDB SQL stating what the sensor queries return, where SQL can state it; the tests compare."""

from strata.plans.diaries_sql import DIARY_REPAIR_SQL

_KEPT = ["hr", "br", "posture", "activity", "peak_accel", "battery_level", "ecg_amplitude", "ecg_noise",
         "hr_confidence", "vertical_min", "vertical_peak", "lateral_min", "lateral_peak", "sagittal_min",
         "sagittal_peak"]


def _ts(col: str) -> str:
    return (rf"CASE WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,6}})?') "
            rf"THEN TRY_CAST(regexp_replace({col}, '^([0-9]{{2}})/([0-9]{{2}})/([0-9]{{4}}) (.*)$', '\3-\2-\1 \4') AS TIMESTAMP) END")


def _kept(c: str) -> str:
    cond = f"{c} <> 65535"
    if c == "hr":
        cond += " AND hr >= 25"
    if c == "br":
        cond += " AND br >= 4"
    return f"CASE WHEN {cond} THEN {c} END AS {c}"


_CLEAN = f"""
WITH clean AS (
  SELECT cohort, subject, recording, {_ts('time')} AS ts, {', '.join(_kept(c) for c in _KEPT)}
  FROM (SELECT DISTINCT * FROM sensor_summary))
"""

SUMMARY_PRUNE_SQL = _CLEAN + "SELECT * FROM clean"

RECORDING_STATS_SQL = f"""
WITH t AS (SELECT cohort, subject, recording, {_ts('time')} AS ts FROM sensor_summary),
r AS (SELECT cohort, subject, recording, min(ts) AS s, max(ts) AS e FROM t WHERE ts IS NOT NULL GROUP BY ALL),
x AS (SELECT cohort, subject, recording, CAST(s AS DATE) AS rec_date,
             CAST(round_even(hour(s) + minute(s) / 60.0, 0) AS INTEGER) AS start_hour,
             CAST(round_even(hour(e) + minute(e) / 60.0, 0) AS INTEGER) AS end_hour,
             date_diff('microsecond', s, e) / 3.6e9 AS hours
      FROM r)
SELECT *, sum(hours) OVER (PARTITION BY cohort, subject) AS subject_hours,
       count(*) OVER (PARTITION BY cohort, subject) AS subject_recordings
FROM x
"""

SENSOR_DESCRIBE_SQL = _CLEAN + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS measure, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
       quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM clean""" for c in _KEPT)

SENSOR_SHARE_WHERE_SQL = """
SELECT 'hr_confidence_zero' AS condition, count_if(hr_confidence = 0) / count(*) AS share FROM sensor_summary
UNION ALL SELECT 'hr_confidence_20_plus', count_if(hr_confidence >= 20) / count(*) FROM sensor_summary
UNION ALL SELECT 'hrv_65535', count_if(hrv = 65535) / count(*) FROM sensor_summary
UNION ALL SELECT 'br_amplitude_65535', count_if(br_amplitude = 65535) / count(*) FROM sensor_summary
"""

SENSOR_CORRELATION_SQL = _CLEAN + "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS a, '{b}' AS b, count(*) AS n,
       CASE WHEN count(*) >= 2 AND min({a}) < max({a}) AND min({b}) < max({b})
            THEN greatest(-1.0, least(1.0, corr({a}, {b}))) END AS r
FROM clean WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for i, a in enumerate(_KEPT) for b in _KEPT[i + 1:])

HR_HISTOGRAM_SQL = _CLEAN + """
, v AS (SELECT CAST(hr AS DOUBLE) AS v FROM clean WHERE hr IS NOT NULL),
b AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
bins AS (SELECT unnest(CASE WHEN hi = lo THEN [0] ELSE range(0, 10) END) AS bin, lo, hi FROM b WHERE lo IS NOT NULL),
c AS (SELECT CASE WHEN hi = lo THEN 0 ELSE least(CAST(floor((v - lo) / ((hi - lo) / 10)) AS INTEGER), 9) END AS bin,
             count(*) AS n
      FROM v, b GROUP BY 1)
SELECT CAST(bins.bin AS INTEGER) AS bin,
       CASE WHEN hi = lo THEN lo ELSE lo + bins.bin * (hi - lo) / 10 END AS lower,
       CASE WHEN hi = lo THEN lo WHEN bins.bin = 9 THEN hi ELSE lo + (bins.bin + 1) * (hi - lo) / 10 END AS upper,
       coalesce(c.n, 0) AS count
FROM bins LEFT JOIN c ON bins.bin = c.bin
"""

SENSOR_CENTRAL_TENDENCY_SQL = _CLEAN + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS measure, quantile_cont({c}, 0.5) AS median, avg({c}) AS mean,
       (SELECT CAST({c} AS DOUBLE) FROM clean WHERE {c} IS NOT NULL GROUP BY {c}
        ORDER BY count(*) DESC, {c} LIMIT 1) AS mode
FROM clean""" for c in _KEPT)

SUMMARY_RESAMPLE_SQL = _CLEAN + """
, m AS (SELECT cohort, subject, recording, date_trunc('minute', ts) AS minute_start, avg(hr) AS hr_mean
        FROM clean WHERE ts IS NOT NULL GROUP BY ALL),
span AS (SELECT cohort, subject, recording, min(minute_start) AS a, max(minute_start) AS b FROM m GROUP BY ALL),
grid AS (SELECT cohort, subject, recording, unnest(generate_series(a, b, INTERVAL 1 MINUTE)) AS minute_start FROM span)
SELECT g.cohort, g.subject, g.recording, g.minute_start, m.hr_mean,
       last_value(m.hr_mean IGNORE NULLS) OVER (PARTITION BY g.cohort, g.subject, g.recording ORDER BY g.minute_start
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hr_filled
FROM grid g LEFT JOIN m USING (cohort, subject, recording, minute_start)
"""

SUMMARY_SKIP_WARMUP_SQL = f"""
WITH t AS (SELECT *, {_ts('time')} AS ts FROM (SELECT DISTINCT * FROM sensor_summary)),
n AS (SELECT cohort, subject, recording, ts, hr, br,
             row_number() OVER (PARTITION BY cohort, subject, recording ORDER BY ts, hr NULLS FIRST, time) AS position
      FROM t WHERE ts IS NOT NULL)
SELECT cohort, subject, recording, ts, CAST(position AS INTEGER) AS position, hr, br FROM n WHERE position > 60
"""

_WAVES = f"""
WITH w AS (SELECT *, {_ts('time')} AS ts FROM (SELECT DISTINCT * FROM waveforms)),
s AS (SELECT * FROM w WHERE ts IS NOT NULL)
"""

_ALIGNED = _WAVES + """
, ps AS (
  SELECT cohort, subject, recording, date_trunc('second', ts) AS second,
         avg(vertical) FILTER (WHERE channel = 'accel') AS v_mean,
         avg("lateral") FILTER (WHERE channel = 'accel') AS l_mean,
         avg(sagittal) FILTER (WHERE channel = 'accel') AS s_mean,
         stddev_samp(vertical) FILTER (WHERE channel = 'accel') AS v_std,
         stddev_samp("lateral") FILTER (WHERE channel = 'accel') AS l_std,
         stddev_samp(sagittal) FILTER (WHERE channel = 'accel') AS s_std,
         avg(breathing) FILTER (WHERE channel = 'breathing') AS b_wf_mean,
         stddev_samp(breathing) FILTER (WHERE channel = 'breathing') AS b_wf_std,
         avg(ecg) FILTER (WHERE channel = 'ecg') AS ecg_wf_mean,
         stddev_samp(ecg) FILTER (WHERE channel = 'ecg') AS ecg_wf_std,
         count_if(channel = 'accel') AS n_accel
  FROM s GROUP BY ALL),
span AS (SELECT cohort, subject, recording, min(second) AS a, max(second) AS b FROM ps WHERE n_accel > 0 GROUP BY ALL),
grid AS (SELECT cohort, subject, recording, unnest(generate_series(a, b, INTERVAL 1 SECOND)) AS second FROM span),
aligned AS (
  SELECT g.cohort, g.subject, g.recording, g.second, v_mean, l_mean, s_mean, v_std, l_std, s_std,
         b_wf_mean, b_wf_std, ecg_wf_mean, ecg_wf_std
  FROM grid g LEFT JOIN ps USING (cohort, subject, recording, second))
"""

ALIGN_SIGNALS_SQL = _ALIGNED + "SELECT * FROM aligned"

ALIGNED_SIGNAL_WINDOWS_SQL = _ALIGNED + """
SELECT cohort, subject, recording, second,
       b_wf_mean - lag(b_wf_mean, 1) OVER o AS b_diff1,
       b_wf_mean - lag(b_wf_mean, 25) OVER o AS b_diff25,
       avg(b_wf_mean) OVER (o ROWS BETWEEN 24 PRECEDING AND CURRENT ROW) AS b_roll25,
       stddev_samp(ecg_wf_mean) OVER (o ROWS BETWEEN 1499 PRECEDING AND CURRENT ROW) AS ecg_roll_std1500
FROM aligned WINDOW o AS (PARTITION BY cohort, subject, recording ORDER BY second)
"""

SIGNAL_STANDARDIZE_SQL = _ALIGNED + """
SELECT cohort, subject, recording, second,
       CASE WHEN stddev_pop(b_wf_mean) OVER p > 0
            THEN (b_wf_mean - avg(b_wf_mean) OVER p) / stddev_pop(b_wf_mean) OVER p END AS b_z,
       CASE WHEN stddev_pop(ecg_wf_mean) OVER p > 0
            THEN (ecg_wf_mean - avg(ecg_wf_mean) OVER p) / stddev_pop(ecg_wf_mean) OVER p END AS ecg_z
FROM aligned WINDOW p AS (PARTITION BY cohort, subject, recording)
"""

SENSOR_TIME_SLICE_SQL = _WAVES + """
SELECT cohort, subject, recording, ts, breathing AS value FROM s
WHERE channel = 'breathing' AND ts BETWEEN TIMESTAMP '2014-10-01 00:00:00' AND TIMESTAMP '2014-10-04 23:59:59.999'
"""

SUBJECT_SENSOR_DAYS_SQL = _CLEAN + """
SELECT cohort, subject, CAST(ts AS DATE) AS day, count(*) / 3600.0 AS worn_hours, avg(hr) AS mean_hr,
       avg(br) AS mean_br
FROM clean WHERE ts IS NOT NULL GROUP BY ALL
"""

VITALS_WITH_GLUCOSE_SQL = "WITH clean_rows AS (" + SUMMARY_PRUNE_SQL + "), glucose_rows AS (" + DIARY_REPAIR_SQL + """),
minutes AS (SELECT cohort, subject, recording, date_trunc('minute', ts) AS minute_start,
                   avg(hr) AS hr_mean, avg(br) AS br_mean, avg(activity) AS activity_mean
            FROM clean_rows WHERE ts IS NOT NULL GROUP BY ALL),
latest AS (SELECT m.*, g.reading_ts, g.glucose,
                  row_number() OVER (PARTITION BY m.cohort, m.subject, m.recording, m.minute_start
                                     ORDER BY g.reading_ts DESC NULLS LAST, g.glucose DESC) AS n
           FROM minutes m LEFT JOIN (SELECT * FROM glucose_rows WHERE glucose IS NOT NULL) g
             ON g.cohort = m.cohort AND g.subject = m.subject AND g.reading_ts <= m.minute_start)
SELECT * EXCLUDE (n) FROM latest WHERE n = 1
"""
