"""Typed access to the raw tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.sources.io import read_table
from strata.sources.schemas import SCHEMAS


def load(spark: SparkSession, base: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` from ``base`` with its declared schema.

    Passing ``columns`` projects right at the scan so only those Parquet
    columns are read.
    """
    df = read_table(spark, base, name, SCHEMAS.get(name))
    return df.select(*columns) if columns else df
