"""Running array code over the documents of a table, a bounded slice at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strata.llm.words import SLICE_BYTES, slices
from strata.session import ship_package

#: Rows and bytes that Spark hands to a Python worker at once. Texts may be long.
BATCH = {"spark.sql.execution.arrow.maxRecordsPerBatch": "2000", "spark.sql.execution.arrow.maxBytesPerBatch": "16m"}


def prepare(spark: SparkSession) -> None:
    """Let Python workers import this package, and keep the batches that they get small."""
    ship_package(spark)
    for key, value in BATCH.items():
        spark.conf.set(key, value)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` holds about ``limit`` bytes in each."""
    for batch in batches:
        for first, last in slices(batch.column(column), limit):
            yield batch.slice(first, last - first)


def map_slices(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, column: str = "text") -> DataFrame:
    """``work`` applied to bounded slices of ``df``, each by itself."""
    prepare(df.sparkSession)
    return df.mapInArrow(lambda batches: map(work, text_slices(batches, column)), schema)
