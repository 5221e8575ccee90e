"""Spark session settings and shared storage locations.

The library never hard-codes a data folder. Jobs receive their input folder
as an argument and put their outputs under an output root taken from the
session (``spark.strata.output.dir``, else the SQL warehouse folder). Lineage cuts
and streaming checkpoints go under the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import functools
import os
import posixpath
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Settings that every job relies on: ANSI semantics, UTC session clock so
# zone-less timestamps round-trip unchanged, adaptive execution with skew
# splitting, and Arrow for the few pandas stages.
SESSION_DEFAULTS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Stored pages are large; keep Arrow batches for the pandas stages small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}

_SHIPPED: set = set()
_TABLES = threading.local()


def build_session(master: str | None = None, app: str = "strata",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    ``spark.checkpoint.dir`` is read from the session; the SparkContext's
    checkpoint folder is the fallback. When neither is set, a local session
    uses its output root; on a cluster, where that may be a folder that other
    machines can't see, it is an error.
    """
    root = _conf(spark, "spark.checkpoint.dir")
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = posixpath.join(output_root(spark), "_checkpoints")
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their outputs when given no path."""
    root = _conf(spark, "spark.strata.output.dir") or _conf(spark, "spark.sql.warehouse.dir")
    return (root or "spark-warehouse").rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    return posixpath.join(output_root(spark), *parts)


def cut_lineage(df: DataFrame, name: str) -> DataFrame:
    """Materialise ``df`` as Parquet in the checkpoint folder and read it back.

    Used between stages of iterative jobs so that a lost executor recomputes
    from the written table instead of from the original input.
    """
    spark = df.sparkSession
    path = posixpath.join(checkpoint_root(spark), "tables", f"{name}-{uuid.uuid4().hex}")
    df.write.mode("overwrite").parquet(path)
    _written().append(path)
    return spark.read.parquet(path)


def _written() -> list[str]:
    """Tables that ``cut_lineage`` wrote in this thread and that weren't removed."""
    if not hasattr(_TABLES, "paths"):
        _TABLES.paths = []
    return _TABLES.paths


def settle(spark: SparkSession, make: Callable[[], DataFrame], name: str) -> DataFrame:
    """What ``make`` returns, written by ``cut_lineage``, and without the tables that this thread wrote on the way there."""
    before = len(_written())
    result = cut_lineage(make(), name)
    _remove(spark, slice(before, -1))
    return result


def tidy(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """A job that returns a table written for good, made to remove the intermediate tables of its thread at its end."""
    @functools.wraps(job)
    def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
        before = len(_written())
        result = job(spark, *args, **kwargs)
        _remove(spark, slice(before, None))
        return result

    return run


def _remove(spark: SparkSession, some: slice) -> None:
    for path in _written()[some]:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    del _written()[some]


def ship_package(spark: SparkSession) -> None:
    """Make the ``strata`` package importable by Python workers.

    Stages that run Python in tasks call this once per SparkContext. The
    package is zipped on the driver and distributed with ``addPyFile``, the
    same mechanism as ``--py-files``.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    # Clusters that already ship the package (--py-files) can turn this off.
    if (_conf(spark, "spark.strata.shipPackage") or "true").lower() == "false" \
            or "strata" in (_conf(spark, "spark.submit.pyFiles") or ""):
        _SHIPPED.add(key)
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="strata-py-"), "strata.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
