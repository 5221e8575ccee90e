"""Lasting spells of low or high glucose, kept up to date while diary rows arrive.

Rows may arrive late, twice, or after a restart. Each micro-batch:

1. stores its readings in a table partitioned by day and batch id (rewriting the
   same partitions if a batch is replayed after a failure);
2. sums up the readings of the days that it touched as runs, which are stretches
   of one subject's day that stay low, high or in range without a pause;
3. replaces just those days' partitions of the table of runs.

Spells are runs joined where they meet at midnight. A late reading thus corrects
the spells of its day, and the work of a batch grows with the days that it touches.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.diaries import KEYS, repair_glucose
from strata.sources.io import exists, table_path
from strata.sources.schemas import GLUCOSE_LOG
from strata.streaming.sources import file_stream, state_paths

#: Limits of the normal range, and the longest pause within a spell, which is also its least length.
LOW, HIGH = 3.9, 10.0
MINUTES = 15

READINGS = "cohort string, subject string, reading_ts timestamp_ntz, glucose double, day date, batch_id bigint"
RUNS = "cohort string, subject string, start_ts timestamp_ntz, end_ts timestamp_ntz, kind string, readings bigint, lowest double, highest double, day date"


def join_runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Neighbouring rows of the table of runs made one where they are of one kind and at most MINUTES apart, within ``keys``."""
    series = Window.partitionBy(*keys).orderBy("start_ts")
    pause = F.timestamp_diff("MICROSECOND", F.lag("end_ts").over(series), F.col("start_ts"))
    goes_on = (F.lag("kind").over(series) == F.col("kind")) & (pause <= MINUTES * 60_000_000)
    marked = rows.withColumn("_new", F.when(goes_on, 0).otherwise(1))
    numbered = marked.withColumn("_run", F.sum("_new").over(series.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_run", "kind").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("readings").alias("readings"),
        F.min("lowest").alias("lowest"), F.max("highest").alias("highest")).drop("_run")


def _update(batch: DataFrame, batch_id: int, readings_path: str, runs_path: str) -> None:
    spark = batch.sparkSession
    rows = repair_glucose(batch).where("type = 'cgm' and reading_ts is not null and glucose is not null")
    rows = rows.select(*KEYS, "reading_ts", "glucose", F.to_date("reading_ts").alias("day"), F.lit(batch_id).cast("bigint").alias("batch_id"))
    replace = lambda df, path, *by: df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)
    replace(rows, readings_path, "day", "batch_id")
    days = [r.day for r in rows.select("day").distinct().collect()]  # named, so that the scan skips all other days
    if not days:
        return
    stored = spark.read.schema(READINGS).parquet(readings_path).where(F.col("day").isin(days))
    known = stored.groupBy(*KEYS, "day", "reading_ts").agg(F.max("glucose").alias("glucose"))
    kind = F.when(F.col("glucose") < LOW, "low").when(F.col("glucose") > HIGH, "high").otherwise("in range")
    single = known.select(*KEYS, "day", F.col("reading_ts").alias("start_ts"), F.col("reading_ts").alias("end_ts"), kind.alias("kind"),
                          F.lit(1).cast("bigint").alias("readings"), F.col("glucose").alias("lowest"), F.col("glucose").alias("highest"))
    replace(join_runs(single, [*KEYS, "day"]), runs_path, "day")


def start_glucose_alerts(spark: SparkSession, log_path: str, checkpoint: str, result_path: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the streaming job; returns the StreamingQuery."""
    readings_path, runs_path = (posixpath.join(result_path, name) for name in ("readings", "runs"))
    writer = (file_stream(spark, log_path, GLUCOSE_LOG, max_files_per_trigger).writeStream
              .foreachBatch(lambda b, i: _update(b, i, readings_path, runs_path)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_spells(spark: SparkSession, result_path: str) -> DataFrame:
    """The spells found so far: low below 3.9 and high above 10.0 mmol/L, lasting for 15 minutes at least."""
    path = posixpath.join(result_path, "runs")
    runs = spark.read.schema(RUNS).parquet(path) if exists(spark, path) else spark.createDataFrame([], RUNS)
    lasts = F.timestamp_diff("MICROSECOND", F.col("start_ts"), F.col("end_ts")) >= MINUTES * 60_000_000
    spells = join_runs(runs, KEYS).where((F.col("kind") != "in range") & lasts)
    return spells.select(*KEYS, "start_ts", "end_ts", "kind", "readings", F.when(F.col("kind") == "low", F.col("lowest")).otherwise(F.col("highest")).alias("extreme"))


def glucose_alerts_stream(spark: SparkSession, base: str) -> DataFrame:
    """Run the stream over all diary rows available now and return the spells."""
    source = table_path(base, "glucose_log")
    checkpoint, result = state_paths(spark, "glucose_alerts", source)
    start_glucose_alerts(spark, source, checkpoint, result).awaitTermination()
    return read_spells(spark, result)
