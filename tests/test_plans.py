"""Plan checks: filters reach the scan, scans read only needed columns, Python only where intended."""

import pytest

from strata.plans import diaries, listings, music, ratings, sensors
from tests.conftest import sf_dir

PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JVM_ONLY = [ratings.highly_rated_breakdown, ratings.most_active_users, ratings.genre_rating_distribution,
            diaries.subject_glucose_summary, diaries.glucose_hourly_grid, diaries.daily_glucose_by_code,
            sensors.summary_resample, sensors.aligned, sensors.sensor_describe, sensors.waveform_quantiles_approx,
            music.min_support_filter, music.scale_interactions]


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_stage(spark, job):
    plan = _plan(job(spark, sf_dir("0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_page_parsing_is_the_python_stage(spark):
    plan = _plan(listings.extracted_listings(spark, sf_dir("0.001")))
    assert "MapInPandas" in plan


def test_rating_filter_reaches_the_scan(spark):
    plan = _plan(ratings.highly_rated_breakdown(spark, sf_dir("0.001")))
    scan = [line for line in plan.splitlines() if "FileScan" in line and "film_ratings" in line][0]
    assert "PushedFilters: [IsNotNull(rating), GreaterThanOrEqual(rating,4.0)" in scan


def test_channel_filter_and_pruning_reach_the_scan(spark):
    plan = _plan(sensors.sensor_time_slice(spark, sf_dir("0.001")))
    scan = [line for line in plan.splitlines() if "FileScan" in line and "waveforms" in line][0]
    assert "EqualTo(channel,breathing)" in scan
    schema = scan.split("ReadSchema: ")[1]
    assert "breathing" in schema and "vertical" not in schema and "ecg" not in schema


def test_page_winners_do_not_read_html_twice(spark):
    plan = _plan(listings.extracted_listings(spark, sf_dir("0.001")))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "listing_pages" in line]
    assert sum("html" in s.split("ReadSchema: ")[1] for s in scans) == 1


def test_blocks_of_one_series_are_dealt_to_tasks_apart(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from strata.operators.windows import block_series
    series = spark.range(1000).withColumn("k", F.lit(1)).repartition("k")
    blocks = block_series(series, ["k"], "id", 5, 5, block_rows=50)
    means = blocks.withColumn("m", F.avg("id").over(Window.partitionBy("k", "_blk").orderBy("id").rowsBetween(-5, 5)))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert means.select(F.spark_partition_id().alias("task")).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
