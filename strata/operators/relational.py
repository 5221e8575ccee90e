"""Relational building blocks: ranked top-k, per-group top-k, joins and filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-k (TakeOrderedAndProject),
    so only ``k`` rows per task are shuffled; the rank window then runs over
    those ``k`` rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, ranked from 1.

    ``row_number() <= k`` lets Spark insert a partial per-group limit before
    the shuffle (WindowGroupLimit), so a large group ships only ``k`` rows
    per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
              .where(F.col(rank_col) <= k))


def min_support(df: DataFrame, user: str, item: str, threshold: int = 10) -> DataFrame:
    """Rows whose user and item each have more than ``threshold`` rows.

    Both counts are taken once on the input (not iterated to a fixed point).
    The counts are map-side combined, so a hot user or item costs one
    partial count per task, and the semi joins run on the small count sets.
    """
    users = df.groupBy(user).count().where(F.col("count") > threshold).select(user)
    items = df.groupBy(item).count().where(F.col("count") > threshold).select(item)
    return df.join(users, user, "left_semi").join(items, item, "left_semi").select(*df.columns)


#: Rows that a task puts in order or compares at once. Their memory is a few hundred MB, however large the table.
ROWS_PER_TASK = 400_000


def task_count(rows: DataFrame) -> int | None:
    """Tasks that share ``rows`` well, or None if the rows are so few that Spark's choice will do."""
    return tasks_for(rows.sparkSession, rows.count())


def tasks_for(spark: SparkSession, n: int) -> int | None:
    """Tasks that share ``n`` rows well, or None as in :func:`task_count`."""
    return max(-(-n // ROWS_PER_TASK), spark.sparkContext.defaultParallelism) if n > ROWS_PER_TASK else None


def drop_copies(df: DataFrame, keys: Sequence[str] | None = None, near: Column | None = None) -> DataFrame:
    """Remove repeated rows (rows equal on ``keys``, or on all columns).

    Repeats are rare in raw feeds, so a map-side partial de-duplication
    would hash nearly every row and remove almost none. Hash-partitioning
    on the key first lets the de-duplication run once, after the single
    shuffle, spread over all reducers. Their number follows from the number of
    rows, which is counted first, so ``df`` should be a plain read. With
    ``near``, which copies must have in common, rows that share it come to the
    same task, where later aggregations can combine them before a shuffle.
    """
    cols, tasks = list(keys) if keys else df.columns, task_count(df)
    by = cols
    if near is not None:
        df, by, cols = df.withColumn("_near", near), ["_near"], [*cols, "_near"]
    spread = df.repartition(tasks, *by) if tasks else df.repartition(*by)
    return (spread.dropDuplicates(cols) if keys else spread.distinct()).drop("_near")


def positions(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "position", tasks: int | None = None) -> DataFrame:
    """1-based position of each row within its key, by ``order``, without one task per key.

    A window partitioned by the key would sort a hot key's rows in a single
    task. Instead the table is sorted globally (range partitioning spreads
    even one huge key over many tasks, ``tasks`` if given), each row gets its
    partition's running index, the sorted table is written once so those
    indexes are fixed, per-partition row counts become offsets, and a row's
    position is its global index minus the first global index of its key.
    """
    from strata.session import cut_lineage

    by = [*[F.col(k) for k in keys], *order]
    ordered = df.repartitionByRange(tasks, *by).sortWithinPartitions(*by) if tasks else df.orderBy(*by)
    tagged = cut_lineage(ordered.select("*", F.spark_partition_id().alias("_pid"),
                                        F.monotonically_increasing_id().alias("_mid")), "positions")
    # One row per partition: the running total of earlier partitions' rows.
    offsets = tagged.groupBy("_pid").agg(F.count("*").alias("_n")).select(
        "_pid", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    indexed = tagged.join(F.broadcast(offsets), "_pid").withColumn("_gi", F.col("_off") + local)
    first = indexed.groupBy(*keys).agg(F.min("_gi").alias("_first"))
    return (indexed.join(first, list(keys))
                   .withColumn(name, (F.col("_gi") - F.col("_first") + 1).cast("int"))
                   .drop("_pid", "_mid", "_off", "_gi", "_first"))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Append frames by column name, keeping duplicates; missing columns are NULL."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def resolve_names(chosen: DataFrame, catalog: DataFrame, name_col: str, id_col: str,
                  subject_col: str = "subject") -> DataFrame:
    """Match names to a catalogue: ``ok`` for one match, ``missing``, ``ambiguous``.

    The catalogue is reduced to one row per name (count and the single id)
    before the join, so a name shared by many rows never fans out.
    """
    names = (catalog.groupBy(F.col(name_col).alias(subject_col))
                    .agg(F.count("*").alias("_matches"), F.min(id_col).alias("_id")))
    joined = chosen.join(names, subject_col, "left")
    status = (F.when(F.col("_matches").isNull(), F.lit("missing"))
               .when(F.col("_matches") == 1, F.lit("ok"))
               .otherwise(F.lit("ambiguous")))
    return (joined.withColumn("status", status)
                  .withColumn(id_col, F.when(F.col("_matches") == 1, F.col("_id")).cast("bigint"))
                  .drop("_matches", "_id"))


def similar_texts(asked: DataFrame, known: DataFrame, text: str, distance: int) -> DataFrame:
    """(text, other, distance): for each different text of ``asked``, those of ``known`` at most ``distance`` edits away.

    An edit inserts, deletes or replaces a character. Known texts are cut into
    one piece more than there may be edits, so one piece at least stays whole
    and stands in the asked text, moved by ``distance`` places at most. Both
    sides meet by an equi-join on such pieces; only those pairs are compared.
    """
    parts = distance + 1
    start = lambda length, n: F.floor(length * n / parts).cast("int")
    length, part = F.col("_length"), F.col("_part")
    begin, size = start(length, part), start(length, part + 1) - start(length, part)
    every = lambda low, high, name: F.explode(F.sequence(low, high)).alias(name)
    piece = lambda c, at: F.substring(c, at + 1, size).alias("_piece")
    there = known.select(F.col(text).alias("other"), F.length(text).alias("_length"), every(F.lit(0), F.lit(distance), "_part"))
    there = there.select("other", "_length", "_part", piece(F.col("other"), begin))
    here = asked.select(text, every(F.greatest(F.length(text) - distance, F.lit(0)), F.length(text) + distance, "_length"))
    here = here.select("*", every(F.lit(0), F.lit(distance), "_part")).select("*", every(begin - distance, begin + distance, "_at"))
    here = here.where((F.col("_at") >= 0) & (F.col("_at") + size <= F.length(text))).select(text, "_length", "_part", piece(F.col(text), F.col("_at"))).distinct()
    pairs = here.join(there, ["_length", "_part", "_piece"]).select(text, "other").distinct()
    return pairs.withColumn("distance", F.levenshtein(text, "other", distance)).where("distance >= 0")
