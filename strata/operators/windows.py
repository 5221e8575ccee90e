"""Order-dependent series operators.

The window operators take the series keys and a total order and return a
Column to select next to the row; their windows are partitioned by the
series key and use bounded or running row frames, which stream through a
series without buffering it. Whole-series statistics (``standardize``) are
grouped aggregations joined back instead of partition-wide windows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _w(keys: Sequence[str], order: Sequence[Column]):
    return Window.partitionBy(*keys).orderBy(*order)


def centered_mean(keys, order, col: str, k: int) -> Column:
    """Mean of ``k`` rows centred on the row; an even ``k`` takes the extra row ahead.

    NULL unless all ``k`` rows exist.
    """
    frame = _w(keys, order).rowsBetween(-((k - 1) // 2), k // 2)
    return F.when(F.count(F.lit(1)).over(frame) == k, F.avg(col).over(frame))


def centered_weighted_mean(keys, order, col: str) -> Column:
    """The 2x4 centred moving average: weights 1/8, 1/4, 1/4, 1/4, 1/8; NULL near the ends."""
    w = _w(keys, order)
    x = F.col(col)
    return (F.lag(x, 2).over(w) + 2 * F.lag(x, 1).over(w) + 2 * x + 2 * F.lead(x, 1).over(w)
            + F.lead(x, 2).over(w)) / 8.0


def ema_depth(alpha: float, tolerance: float = 1e-17) -> int:
    """Rows back after which a value's weight ``(1-alpha)^K`` in the EMA is below ``tolerance``."""
    return max(1, math.ceil(math.log(tolerance) / math.log(1.0 - alpha))) if alpha < 1 else 0


def ema(keys, order, col: str, alpha: float, tolerance: float = 1e-17) -> Column:
    """Exponential moving average ``e[i] = alpha*x[i] + (1-alpha)*e[i-1]``, seeded by the first value.

    A value ``K`` rows back weighs ``(1-alpha)^K``; the recursion is folded
    over a bounded frame of ``K`` rows where that weight is below
    ``tolerance``, so rows near the start are exact and later rows differ
    from the full recursion by less than ``tolerance`` times the data range.
    """
    depth = ema_depth(alpha, tolerance)
    frame = _w(keys, order).rowsBetween(-depth, 0)
    values = F.collect_list(F.col(col).cast("double")).over(frame)
    return F.aggregate(F.slice(values, 2, depth + 1), values[0],
                       lambda acc, x: F.lit(alpha) * x + F.lit(1.0 - alpha) * acc)


def lag_difference(keys, order, col: str, lag: int = 1) -> Column:
    """``x[i] - x[i-lag]``; NULL for the first ``lag`` rows or a NULL operand."""
    return F.col(col) - F.lag(col, lag).over(_w(keys, order))


def rolling_mean(keys, order, col: str, n: int, min_periods: int = 1) -> Column:
    """Trailing mean of the non-NULL values among the current and ``n - 1`` previous rows."""
    frame = _w(keys, order).rowsBetween(1 - n, 0)
    return F.when(F.count(col).over(frame) >= min_periods, F.avg(col).over(frame))


def rolling_std(keys, order, col: str, n: int) -> Column:
    """Trailing sample deviation of the non-NULL values among the current and ``n - 1`` previous rows.

    Computed from running sums of values centred on the series' first
    value, differenced ``n`` rows apart, so the cost per row does not grow
    with ``n``. NULL below two values.
    """
    w = _w(keys, order)
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    # Centre on the series' first value: a running frame, so nothing is
    # buffered, and it is constant over every row that has a value.
    centre = F.first(col, ignorenulls=True).over(running)
    x = F.col(col) - centre
    c = F.count(col).over(running)
    s1 = F.coalesce(F.sum(x).over(running), F.lit(0.0))
    s2 = F.coalesce(F.sum(x * x).over(running), F.lit(0.0))
    cn = c - F.coalesce(F.lag(c, n).over(w), F.lit(0))
    s1n = s1 - F.coalesce(F.lag(s1, n).over(w), F.lit(0.0))
    s2n = s2 - F.coalesce(F.lag(s2, n).over(w), F.lit(0.0))
    var = (s2n - s1n * s1n / cn) / (cn - 1)
    return F.when(cn >= 2, F.sqrt(F.greatest(var, F.lit(0.0))))


def slice_rows(position: Column, start: int = 0, stop: int | None = None, step: int = 1) -> Column:
    """Predicate for a slice ``[start:stop:step]`` of each series by its 0-based positions."""
    i = position
    cond = (i >= start) & (F.pmod(i - start, F.lit(step)) == 0)
    if stop is not None:
        cond = cond & (i < stop)
    return cond


def standardize(df: DataFrame, keys: Sequence[str], cols: dict[str, str]) -> DataFrame:
    """Add z-scores ``{new: source}`` using each series' mean and population deviation.

    NULL for a NULL value or a zero deviation. The statistics are a grouped
    aggregation (combined map-side, one row per series) joined back, rather
    than a window that would hold each series in one task.
    """
    stats = df.groupBy(*keys).agg(*[x for src in cols.values() for x in (
        F.avg(src).alias(f"_m_{src}"), F.stddev_pop(src).alias(f"_s_{src}"))])
    joined = df.join(stats, list(keys))
    out = joined.select(*df.columns, *[
        F.when(F.col(f"_s_{src}") > 0, (F.col(src) - F.col(f"_m_{src}")) / F.col(f"_s_{src}")).alias(new)
        for new, src in cols.items()])
    return out


BLOCK_ROWS = 100_000


def block_series(df: DataFrame, keys: Sequence[str], pos_col: str, reach_back: int, reach_ahead: int,
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Cut series into blocks of ``block_rows`` positions, padded for frames that cross a cut.

    Adds ``_blk`` (the block a copy belongs to) and ``_own`` (true for the
    row's own block). A row also goes, as padding, to the next block when it
    lies within ``reach_back`` positions of that block's start, and to the
    previous block when within ``reach_ahead`` of its end. Window operators
    partitioned by (series keys, ``_blk``) then see every neighbour their
    frames reach, each block is a bounded task however long the series, and
    keeping ``_own`` rows gives each row once. The rows are dealt to tasks by
    series and block, since a table already dealt by series would otherwise
    stay so. ``pos_col`` holds 0- or
    1-based consecutive positions within the series.
    """
    if reach_back >= block_rows or reach_ahead >= block_rows:
        raise ValueError("frames must be shorter than a block")
    pos = F.col(pos_col)
    own = F.floor(pos / block_rows)
    copies = F.array(
        F.struct(own.alias("b"), F.lit(True).alias("own")),
        F.when(pos >= (own + 1) * block_rows - reach_back, F.struct((own + 1).alias("b"), F.lit(False).alias("own"))),
        F.when(pos < own * block_rows + reach_ahead, F.struct((own - 1).alias("b"), F.lit(False).alias("own"))))
    return (df.select("*", F.explode(F.filter(copies, lambda c: c.isNotNull())).alias("_copy"))
              .select("*", F.col("_copy.b").alias("_blk"), F.col("_copy.own").alias("_own")).drop("_copy")
              .repartition(*keys, "_blk"))
