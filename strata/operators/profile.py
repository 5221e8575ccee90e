"""Profiling: per-column statistics, distributions and correlations.

The column-wise profiles compute the plain statistics of every column in one
aggregation (partial aggregates per task, one small merge), then reshape
the single result row into one row per column. Quantiles and modes come from
counts of equal values, sorted over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import cut_lineage

QUARTILES = [0.25, 0.5, 0.75]


def _long(row_df: DataFrame, names: Sequence[str], fields: Sequence[str], key: str) -> DataFrame:
    """Turn one wide row of ``<name>__<field>`` columns into one row per name."""
    structs = [F.struct(F.lit(n).alias(key), *[F.col(f"{n}__{f}").alias(f) for f in fields]) for n in names]
    return row_df.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def null_profile(df: DataFrame) -> DataFrame:
    """(column_name, data_type, non_null) for every column, in one pass."""
    names = df.columns
    types = dict(df.dtypes)
    wide = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"{c}__non_null") for c in names])
    wide = wide.select(*[F.lit(types[c]).alias(f"{c}__data_type") for c in names],
                       *[F.col(f"{c}__non_null") for c in names])
    return _long(wide, names, ["data_type", "non_null"], "column_name")


def distinct_counts(df: DataFrame) -> DataFrame:
    """(column_name, distinct_values): exact distinct non-NULL values per column."""
    names = df.columns
    wide = df.agg(*[F.count_distinct(F.col(f"`{c}`")).alias(f"{c}__distinct_values") for c in names])
    return _long(wide, names, ["distinct_values"], "column_name")


def exact_ranks(values: DataFrame, keys: Sequence[str], points: Sequence[float], interpolate: bool = True) -> DataFrame:
    """(keys, quantiles, mode) of the column ``value`` per key, exact for groups and value counts of any size.

    Quantiles interpolate linearly at ``p * (n - 1)``, or take the lower of
    both values there, so that each is a value of its group; the mode is the most
    frequent value, the smallest on ties; NULLs don't count. Equal values are
    counted first. The counts are then sorted over all tasks and written once,
    and each task's running counts start from the totals of the tasks before
    it, so that neither a key nor its values meet in one place.
    """
    counts = values.where("value is not null").groupBy(*keys, "value").agg(F.count("*").alias("_n"))
    counts = cut_lineage(counts.orderBy(*keys, "value").withColumn("_task", F.spark_partition_id()), "value-counts")
    before = Window.partitionBy(*keys).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = counts.groupBy(*keys, "_task").agg(F.sum("_n").alias("_of_task"))  # at most one row per key and task
    tasks = tasks.select(*keys, "_task", F.coalesce(F.sum("_of_task").over(before), F.lit(0)).alias("_before"),
                         F.sum("_of_task").over(Window.partitionBy(*keys)).alias("_total"))
    same = [F.col(f"c.{k}").eqNullSafe(F.col(f"t.{k}")) for k in [*keys, "_task"]]
    placed = counts.alias("c").join(tasks.alias("t"), same).select("c.*", "_before", "_total")
    running = F.sum("_n").over(Window.partitionBy(*keys, "_task").orderBy("value"))
    placed = placed.withColumn("_end", F.col("_before") + running)

    def at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("_end")) & (rank >= F.col("_end") - F.col("_n")), F.col("value")))

    def quantile(p: float) -> Column:
        place = F.lit(p) * (F.max("_total") - 1)
        row_place = F.lit(p) * (F.col("_total") - 1)
        low, high = at(F.floor(row_place)), at(F.ceil(row_place))
        if not interpolate:
            return low
        return F.when(low == high, low).otherwise((F.ceil(place) - place) * low + (place - F.floor(place)) * high)

    return placed.groupBy(*keys).agg(F.array(*[quantile(p) for p in points]).alias("quantiles"),
                                     F.max_by("value", F.struct("_n", -F.col("value"))).alias("mode"))


def _measure_ranks(df: DataFrame, measures: Sequence[str], points: Sequence[float]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    return exact_ranks(df.select(F.inline(pairs)), ["measure"], points)


def describe(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles, max per measure."""
    df = cut_lineage(df.select(*measures), "measures")  # read twice below
    wide = df.agg(*[x.alias(f"{m}__{name}") for m in measures for v in [F.col(m).cast("double")] for name, x in (
        ("count", F.count(v)), ("mean", F.avg(v)), ("std", F.stddev_samp(v)), ("min", F.min(v)), ("max", F.max(v)))])
    plain = _long(wide, measures, ["count", "mean", "std", "min", "max"], "measure")
    q = F.col("quantiles")
    return plain.join(_measure_ranks(df, measures, QUARTILES), "measure", "left").select(
        "measure", "count", "mean", "std", "min", q[0].alias("q25"), q[1].alias("q50"), q[2].alias("q75"), "max")


def central_tendency(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """(measure, median, mean, mode): mode is the most frequent value, smallest on ties."""
    df = cut_lineage(df.select(*measures), "measures")  # read twice below
    means = _long(df.agg(*[F.avg(F.col(m).cast("double")).alias(f"{m}__mean") for m in measures]), measures, ["mean"], "measure")
    return means.join(_measure_ranks(df, measures, [0.5]), "measure", "left").select(
        "measure", F.col("quantiles")[0].alias("median"), "mean", "mode")


def share_where(df: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    """(condition, share): fraction of all rows meeting each condition (NULL never meets)."""
    names = list(conditions)
    wide = df.agg(*[F.try_divide(F.count_if(F.coalesce(p, F.lit(False))).cast("double"),
                                 F.count(F.lit(1)).cast("double")).alias(f"{n}__share")
                    for n, p in conditions.items()])
    return _long(wide, names, ["share"], "condition")


def correlation_pairs(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """(a, b, n, r) for each pair with ``a`` listed before ``b``.

    Each pair uses only rows where both are present; ``r`` is NULL for
    fewer than two rows or a column constant on those rows, never an error.

    Every task reduces its rows to a few d x d matrices of pair-masked
    moments (counts, sums, sums of squares and products of mean-shifted
    values, minima and maxima) with NumPy; Spark sums them over tasks. The
    cost is one scan, and the plan stays small however many pairs there are.

    Values are shifted by per-column means for numerical conditioning.
    """
    from strata.session import ship_package

    ship_package(df.sparkSession)
    d = len(measures)
    means = df.agg(*[F.avg(F.col(m).cast("double")) for m in measures]).first()
    shift = np.array([0.0 if v is None else float(v) for v in means])
    names = ["n", "sx", "sxx", "sxy", "lo", "hi"]

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = {k: np.zeros((d, d)) for k in names[:4]}
        lo, hi = np.full((d, d), np.inf), np.full((d, d), -np.inf)
        for pdf in batches:
            x = pdf.to_numpy(dtype=np.float64) - shift
            m = ~np.isnan(x)
            x0 = np.where(m, x, 0.0)
            mf = m.astype(np.float64)
            acc["n"] += mf.T @ mf
            acc["sx"] += x0.T @ mf
            acc["sxx"] += (x0 * x0).T @ mf
            acc["sxy"] += x0.T @ x0
            for b in range(d):
                rows = m[:, b]
                if rows.any():
                    sub, msub = x[rows], m[rows]
                    lo[:, b] = np.minimum(lo[:, b], np.where(msub, sub, np.inf).min(axis=0))
                    hi[:, b] = np.maximum(hi[:, b], np.where(msub, sub, -np.inf).max(axis=0))
        out = {k: [acc[k].ravel().tolist()] for k in names[:4]}
        out["lo"], out["hi"] = [lo.ravel().tolist()], [hi.ravel().tolist()]
        yield pd.DataFrame(out)

    schema = ", ".join(f"{k} array<double>" for k in names)
    parts = df.select(*[F.col(m).cast("double").alias(m) for m in measures]).mapInPandas(moments, schema)
    cells = parts.select(F.posexplode(F.arrays_zip(*names)).alias("cell", "z")).groupBy("cell").agg(
        F.sum("z.n").alias("n"), F.sum("z.sx").alias("sx"), F.sum("z.sxx").alias("sxx"),
        F.sum("z.sxy").alias("sxy"), F.min("z.lo").alias("lo"), F.max("z.hi").alias("hi"))
    # cell = a * d + b holds the moments of column a over rows where b is also present.
    pairs = [(i, j) for i in range(d) for j in range(i + 1, d)]
    index = df.sparkSession.createDataFrame(
        [(measures[i], measures[j], i * d + j, j * d + i) for i, j in pairs], "a string, b string, ab int, ba int")
    x = cells.select(F.col("cell").alias("ab"), F.col("n"), F.col("sx").alias("sa"), F.col("sxx").alias("saa"),
                     F.col("sxy").alias("sab"), (F.col("lo") < F.col("hi")).alias("va"))
    y = cells.select(F.col("cell").alias("ba"), F.col("sx").alias("sb"), F.col("sxx").alias("sbb"),
                     (F.col("lo") < F.col("hi")).alias("vb"))
    j = index.join(x, "ab").join(y, "ba")
    n = F.col("n")
    cov = F.col("sab") - F.col("sa") * F.col("sb") / n
    va = F.col("saa") - F.col("sa") * F.col("sa") / n
    vb = F.col("sbb") - F.col("sb") * F.col("sb") / n
    ok = (n >= 2) & F.col("va") & F.col("vb") & (va > 0) & (vb > 0)
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cov / F.sqrt(va * vb)))
    return j.select("a", "b", n.cast("bigint").alias("n"), F.when(ok, r).alias("r"))


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width bin counts of the non-NULL values of ``col``, empty bins included.

    Bin ``i`` covers ``[lo + i*w, lo + (i+1)*w)``; the last bin also holds the
    maximum. A constant column gives one bin holding every value. The data
    is read once, into counts per distinct value (combined map-side); the
    bounds and the bins are computed from that small table.
    """
    counts = (df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
                .groupBy("v").agg(F.count("*").alias("n")))
    bounds = counts.agg(F.struct(F.min("v").alias("lo"), F.max("v").alias("hi")).alias("b")).scalar()
    lo, hi = bounds["lo"], bounds["hi"]
    w = (hi - lo) / bins
    idx = F.when(hi == lo, F.lit(0)).otherwise(F.least(F.floor((F.col("v") - lo) / w), F.lit(bins - 1)).cast("int"))
    binned = counts.select(idx.alias("bin"), "n").groupBy("bin").agg(F.sum("n").alias("count"))
    b = F.col("bin")
    grid = counts.limit(1).select(
        F.explode(F.when(hi == lo, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(bins - 1)))).alias("bin"))
    lower = F.when(hi == lo, lo).otherwise(lo + b * w)
    upper = F.when(hi == lo, lo).otherwise(F.when(b == bins - 1, hi).otherwise(lo + (b + 1) * w))
    return (grid.join(binned, "bin", "left")
                .select(b.cast("int").alias("bin"), lower.alias("lower"), upper.alias("upper"),
                        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def box_stats(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Per group: quartiles, whiskers at the furthest values within 1.5 IQR, outlier count."""
    v = cut_lineage(df.where(F.col(col).isNotNull()).select(*keys, col), "box-values")
    q = F.col("quantiles")
    q = exact_ranks(v.withColumnRenamed(col, "value"), keys, QUARTILES).select(*keys, q[0].alias("q1"), q[1].alias("median"), q[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    lo_fence, hi_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    x = F.col(col)
    # q has one row per group, so this join is against a small table; values
    # below the lower whisker are exactly those below the lower fence, so
    # whiskers and outliers come from the same single pass.
    return (v.join(q, list(keys))
             .groupBy(*keys, "q1", "median", "q3")
             .agg(F.min(F.when(x >= lo_fence, x)).alias("lower_whisker"),
                  F.max(F.when(x <= hi_fence, x)).alias("upper_whisker"),
                  F.count_if((x < lo_fence) | (x > hi_fence)).alias("outliers")))


def value_counts(df: DataFrame, cols: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per value combination; the all-NULL group is omitted, as in pandas."""
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    return df.where(present).groupBy(*cols).agg(F.count("*").alias(name))


def group_means_long(df: DataFrame, key: str, measures: Sequence[str],
                     value_name: str = "mean_value") -> DataFrame:
    """(measure, key, mean) per group and measure: the long form of a measure-by-group table."""
    wide = df.groupBy(key).agg(*[F.avg(F.col(m).cast("double")).alias(m) for m in measures])
    structs = [F.struct(F.lit(m).alias("measure"), F.col(m).alias(value_name)) for m in measures]
    return wide.select(key, F.explode(F.array(*structs)).alias("s")).select("s.measure", key, f"s.{value_name}")


def transposed_means(df: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    """One row per measure and one column per group value holding the group's mean.

    Means are aggregated per group first (one row per group), so only that
    small table is reshaped.
    """
    long = group_means_long(df.where(F.col(key).isNotNull()), key, measures)
    return long.groupBy("measure").pivot(key).agg(F.first("mean_value"))


def rank_positions(df: DataFrame, keys: Sequence[str], entity: str, metric: str, name: str) -> Column:
    """0-based position of each entity when its group is sorted by ``metric`` then entity."""
    w = Window.partitionBy(*keys).orderBy(F.col(metric).asc(), F.col(entity).asc())
    return (F.row_number().over(w) - 1).cast("int").alias(name)
