"""Readers and writers: Parquet tables, delimited text, reloadable tables.

All writers replace their target, so rerunning a job never appends copies.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import cut_lineage


def table_path(base: str, name: str) -> str:
    return posixpath.join(base.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table ``<base>/<name>.parquet``.

    A declared schema is applied on read (columns are matched by name), so a
    file whose physical types drift is caught at the scan, not downstream.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``, asked of the path's own file system."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             header: bool = True, drop_index: bool = True) -> DataFrame:
    """Headed CSV with quoted commas; a saved unnamed index column is dropped."""
    reader = spark.read.option("header", header).option("escape", '"').option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path)
    if drop_index and header:
        unnamed = [c for c in df.columns if c in ("_c0", "") or c.startswith("Unnamed")]
        if unnamed:
            df = df.drop(*unnamed)
    return df


def read_tsv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             header: bool = False) -> DataFrame:
    """Tab-separated text (a file or a folder of part files), no quoting."""
    reader = spark.read.option("sep", "\t").option("quote", "").option("header", header)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_delimited(df: DataFrame, path: str, sep: str = "\t", header: bool = False) -> str:
    """Replace ``path`` with ``df`` as delimited text that ``read_csv`` reads back: quotes inside a field are doubled."""
    df.write.mode("overwrite").option("sep", sep).option("header", header).option("escape", '"').csv(path)
    return path


def arrange_for_folders(df: DataFrame, keys: list[str]) -> DataFrame:
    """Order rows so a per-key write makes few files without a per-key task.

    Range partitioning on the keys and then a deterministic row hash gives
    each task a contiguous run of keys (so a key's rows land in few files
    rather than one file per task), while a key holding a large share of
    the rows is still split over several tasks. The hash keeps the layout
    identical when a task is retried.
    """
    return df.repartitionByRange(*[F.col(k) for k in keys], F.xxhash64(*[F.col(c) for c in df.columns]))


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Replace ``path`` with ``df`` as Parquet, optionally one folder per key."""
    if partition_by:
        # Static overwrite: the whole output is replaced, not only the
        # partitions present in this run.
        writer = (arrange_for_folders(df, partition_by).write.mode("overwrite")
                  .option("partitionOverwriteMode", "static").partitionBy(*partition_by))
    else:
        writer = df.write.mode("overwrite")
    writer.parquet(path)
    return path


def reload_table(spark: SparkSession, name: str, path: str,
                 schema: T.StructType, sep: str = "\t") -> DataFrame:
    """Load delimited text at ``path`` into catalogue table ``name``, replacing it."""
    df = read_tsv(spark, path, schema=schema) if sep == "\t" else \
        spark.read.option("sep", sep).schema(schema).csv(path)
    df.write.mode("overwrite").format("parquet").saveAsTable(name)
    return spark.table(name)


def export_query(df: DataFrame, path: str, sep: str = "\t") -> int:
    """Replace ``path`` with the rows of ``df`` as headerless text; returns rows written."""
    write_delimited(df, path, sep=sep, header=False)
    spark = df.sparkSession
    return spark.read.option("sep", sep).option("quote", "").csv(path).count()


def export_entities(df: DataFrame, selected: DataFrame, keys: list[str], path: str,
                    extra: list[tuple] | None = None) -> str:
    """Write the rows of the chosen entities, one folder per key value.

    ``selected`` holds the chosen key tuples; ``extra`` adds forced ones.
    A semi join keeps the data distributed; no key list reaches the driver.
    """
    chosen = selected.select(*keys)
    if extra:
        spark = df.sparkSession
        forced = spark.createDataFrame(extra, schema=chosen.schema)
        chosen = chosen.unionByName(forced)
    rows = df.join(chosen.distinct(), on=keys, how="left_semi")
    return write_parquet(rows, path, partition_by=keys)


def prune_dataset(df: DataFrame, drop: list[str], path: str,
                  partition_by: list[str] | None = None) -> str:
    """Rewrite ``df`` without the listed columns (absent ones are no error)."""
    present = [c for c in drop if c in df.columns]
    return write_parquet(df.drop(*present), path, partition_by=partition_by)


def read_tree(spark: SparkSession, pattern: str, path_regex: str, keys: list[str],
              schema: T.StructType | None = None, fmt: str = "csv",
              header: bool = True) -> DataFrame:
    """Read all files matching a glob, with key columns taken from each file's path.

    ``path_regex`` has one capture group per key, applied to the file path.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", header)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(pattern)
    fp = F.col("_metadata.file_path")
    return df.select(*[F.regexp_extract(fp, path_regex, i + 1).alias(k) for i, k in enumerate(keys)],
                     *df.columns)


def read_headed_tree(spark: SparkSession, pattern: str, path_regex: str, keys: list[str], fields: dict[str, str]) -> DataFrame:
    """Read comma-separated files that each have a header of their own, with key columns from each file's path.

    ``fields`` gives the wanted columns and their types, by the names in the headers; what a file lacks is NULL in its
    rows, and so is a value of another type. The first of ``fields`` tells headers from other lines, so every file must
    have it; files without it are left out. Keys are always text. Fields may be quoted, but not hold line breaks.
    """
    first = next(iter(fields))
    lines = spark.read.text(pattern).select(F.col("_metadata.file_path").alias("_file"), "value")
    names = F.transform(F.split("value", ","), lambda x: F.trim(F.replace(x, F.lit('"'), F.lit(""))))
    path = F.url_decode(F.replace("_file", F.lit("+"), F.lit("%2B")))
    found = lines.where(F.contains("value", F.lit(first))).where(F.array_contains(names, first)).distinct()
    # Keys and the places of the fields are worked out once a file, not once a line.
    headers = cut_lineage(found.select("_file", F.col("value").alias("_header"), F.size(names).alias("_width"),
                                       *[F.regexp_extract(path, path_regex, n).alias(k) for n, k in enumerate(keys, 1)],
                                       *[(F.array_position(names, name) - 1).cast("int").alias(f"_at_{name}") for name in fields]), "headers")
    width = headers.agg(F.max("_width")).first()[0] or 1
    places = [f"c{n}" for n in range(width)]
    # One short row a file: lines must not be shuffled to meet it.
    rows = lines.join(F.broadcast(headers), "_file").where("value != _header")
    parsed = F.from_csv("value", ", ".join(f"{p} string" for p in places))
    rows = rows.withColumn("_row", F.when(F.contains("value", F.lit('"')), F.array(*[parsed[p] for p in places])).otherwise(F.split("value", ",")))
    value = lambda name, kind: F.nullif(F.get("_row", F.col(f"_at_{name}")), F.lit("")).try_cast(kind).alias(name)
    return rows.select(*keys, *[value(*f) for f in fields.items()])
