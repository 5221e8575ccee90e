"""Streaming file sources and per-input state locations."""

from __future__ import annotations

import hashlib
import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.session import checkpoint_root, output_path


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving under ``path`` as a stream, in arrival order.

    ``path`` is a folder that receives part files, or a single file, in
    which case its folder is watched for files of that name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not _is_dir(spark, path):
        reader = reader.option("pathGlobFilter", posixpath.basename(path))
        path = posixpath.dirname(path)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the path's own file system (local, HDFS, object store)."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.getFileStatus(hpath).isDirectory())
    except Exception:
        return os.path.isdir(path)


def state_paths(spark: SparkSession, job: str, source: str, version: int = 1) -> tuple[str, str]:
    """(checkpoint folder, result folder) of a streaming job reading ``source``.

    Both are keyed by the source path, so the same job over another input
    keeps separate progress and state instead of mixing the two, and by the
    job's state-layout ``version``, so a changed query starts fresh instead
    of failing on an incompatible checkpoint.
    """
    key = hashlib.sha1(f"{version}:{source.rstrip('/')}".encode()).hexdigest()[:12]
    return (posixpath.join(checkpoint_root(spark), "streams", f"{job}-{key}"),
            output_path(spark, "streams", f"{job}-{key}"))
