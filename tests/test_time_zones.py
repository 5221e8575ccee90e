import pytest

from strata.operators.timeseries import resample
from strata.plans import diaries, ratings, sensors
from tests.conftest import sf_dir
from tests.oracle import rows_of

JOBS = [diaries.glucose_hourly_grid, diaries.glucose_window_features, diaries.mean_meal_time,
        diaries.glucose_trend, sensors.summary_resample, sensors.recording_stats, sensors.aligned,
        sensors.sensor_time_slice, sensors.signal_standardize, ratings.ratings_by_year]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_results_do_not_depend_on_session_time_zone(spark, job):
    base = sf_dir("0.001")
    utc = rows_of(job(spark, base))
    for zone in ("Asia/Kolkata", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            other = rows_of(job(spark, base))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert other == utc, zone


def test_resample_buckets_stay_zone_less(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("r", "2014-10-01 08:00:10", 1.0), ("r", "2014-10-01 08:02:10", 3.0)],
                               "rec string, ts string, x double").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    out = resample(df, ["rec"], "ts", "1 minute", {"x": F.avg("x")})
    assert dict(out.dtypes)["bucket_start"] == "timestamp_ntz"
