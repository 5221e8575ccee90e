"""1 Hz signal alignment kept current while raw samples arrive.

Samples may arrive late, twice, or after a restart. Each micro-batch:

1. stores its rows in a raw sample table partitioned by recording and batch
   id (rewriting the same partitions if a batch is replayed after a
   failure, so the store never holds a batch twice);
2. recomputes the aligned rows of only the recordings the batch touched,
   from all their stored samples, de-duplicated;
3. replaces just those recordings' partitions of the aligned table.

The aligned table therefore always equals the batch alignment of every
sample received so far, and the work per batch is proportional to the
recordings it touches, not to the history.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.sensors import ALIGNED_COLUMNS, REC, align_frame, distinct_samples
from strata.sources.io import arrange_for_folders, table_path
from strata.sources.schemas import WAVEFORMS
from strata.streaming.sources import file_stream, state_paths

RAW_SCHEMA = ("channel string, time string, vertical double, lateral double, sagittal double, "
              "breathing double, ecg double, cohort string, subject string, recording string, batch_id bigint")
OUT_SCHEMA = ("second timestamp_ntz, " + ", ".join(f"{c} double" for c in ALIGNED_COLUMNS)
              + ", cohort string, subject string, recording string")


def _update(batch: DataFrame, batch_id: int, raw_path: str, out_path: str) -> None:
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        _store_and_realign(spark, batch, batch_id, raw_path, out_path)
    finally:
        batch.unpersist()


def _store_and_realign(spark: SparkSession, batch: DataFrame, batch_id: int, raw_path: str,
                       out_path: str) -> None:
    rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*REC, "batch_id").parquet(raw_path))
    touched = batch.select(*REC).distinct()
    # A micro-batch touches few recordings; naming them lets the scan skip
    # every other recording's folder, and the semi join keeps the exact keys.
    names = [r.recording for r in touched.select("recording").distinct().collect()]
    stored = (spark.read.schema(RAW_SCHEMA).parquet(raw_path).where(F.col("recording").isin(names))
              .join(touched, REC, "left_semi"))
    (arrange_for_folders(align_frame(distinct_samples(stored)), REC).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*REC).parquet(out_path))


def start_align_stream(spark: SparkSession, waveforms_path: str, checkpoint: str, result_path: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the streaming alignment; returns the StreamingQuery."""
    raw_path = posixpath.join(result_path, "raw_samples")
    out_path = posixpath.join(result_path, "aligned")
    rows = file_stream(spark, waveforms_path, WAVEFORMS, max_files_per_trigger)
    writer = (rows.writeStream.foreachBatch(lambda b, i: _update(b, i, raw_path, out_path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_aligned(spark: SparkSession, result_path: str) -> DataFrame:
    return (spark.read.schema(OUT_SCHEMA).parquet(posixpath.join(result_path, "aligned"))
            .select(*REC, "second", *ALIGNED_COLUMNS))


def align_signals_stream(spark: SparkSession, base: str) -> DataFrame:
    """Run the alignment stream over all sample files available now and return the aligned table."""
    source = table_path(base, "waveforms")
    checkpoint, result = state_paths(spark, "align_signals", source)
    start_align_stream(spark, source, checkpoint, result).awaitTermination()
    return read_aligned(spark, result)
