"""Time-series operators: resampling onto gap-free grids, carry-forward, trends, seasons, sessions and periods."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.times import floor_time
from strata.operators.windows import BLOCK_ROWS, block_series
from strata.session import cut_lineage, ship_package


#: Steps in a segment. Series are cut at fixed times, so a segment has a bounded number of rows however long its series is.
SEGMENT_STEPS = 10_000

UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def step_seconds(step: str) -> int:
    """The length of a step such as ``"1 minute"``."""
    number, unit = step.lower().split()
    return int(number) * UNIT_SECONDS[unit.removesuffix("s")]


def fill_gaps(rows: DataFrame, keys: Sequence[str], time_col: str, step: str, values: Sequence[str],
              in_span: Column | None = None, index: str | None = None, segment_steps: int = SEGMENT_STEPS) -> DataFrame:
    """Complete each series to every ``step`` between its first and last row where ``in_span``.

    ``rows`` holds at most one row per (keys, time), on times that are whole
    steps apart. Every row inside the span emits itself and the empty steps up
    to its successor, with NULL values. ``index`` names a column for each
    row's step number since its series start, a ready-made position for later
    windows.

    Successors are found within segments of ``segment_steps`` steps; the last
    row of a segment takes the first time of the next one that has rows, from
    a table with one row per segment. So one long series is shared by many tasks.
    """
    seconds = step_seconds(step)
    t, in_span = F.col(time_col), F.lit(True) if in_span is None else in_span
    rows = cut_lineage(rows.select(*keys, time_col, *values, in_span.alias("_in"), floor_time(t, seconds * segment_steps).alias("_seg")), "steps")
    series = Window.partitionBy(*keys)
    ends = rows.groupBy(*keys, "_seg").agg(F.min(t).alias("_first"), F.min(F.when(F.col("_in"), t)).alias("_a"), F.max(F.when(F.col("_in"), t)).alias("_b"))
    ends = ends.select(*keys, "_seg", F.min("_a").over(series).alias("_a"), F.max("_b").over(series).alias("_b"), F.lead("_first").over(series.orderBy("_seg")).alias("_later"))
    inside = rows.withColumn("_next", F.lead(time_col).over(Window.partitionBy(*keys, "_seg").orderBy(time_col)))
    kept = inside.join(ends, [*keys, "_seg"]).where(t.between(F.col("_a"), F.col("_b")))
    one = F.expr(f"INTERVAL {seconds} SECOND")
    stop = F.least(F.coalesce("_next", "_later", F.col("_b") + one), F.col("_b") + one) - one
    filled = kept.select(*keys, *[F.col(v).alias(f"_v_{v}") for v in values], t.alias("_t"), "_a", F.explode(F.sequence(t, stop, one)).alias(time_col))
    extra = [F.floor(F.timestamp_diff("SECOND", F.col("_a"), t) / seconds).alias(index)] if index else []
    return filled.select(*keys, time_col, *[F.when(t == F.col("_t"), F.col(f"_v_{v}")).alias(v) for v in values], *extra)


def resample(df: DataFrame, keys: Sequence[str], ts: str, every: str, aggs: dict[str, Column],
             label: str = "bucket_start") -> DataFrame:
    """Aggregate each series per ``every`` (e.g. ``"1 minute"``), on a gap-free grid.

    Buckets are closed on the left and labelled by their start; empty inner
    buckets appear with NULL values.
    """
    bucketed = (df.where(F.col(ts).isNotNull())
                  .groupBy(*keys, floor_time(F.col(ts), step_seconds(every)).alias(label))
                  .agg(*[c.alias(n) for n, c in aggs.items()]))
    return fill_gaps(bucketed, keys, label, every, list(aggs))


def carry_forward(df: DataFrame, keys: Sequence[str], time_col: str, step: str, values: dict[str, str],
                  segment_steps: int = SEGMENT_STEPS) -> DataFrame:
    """``df`` with, for each ``{new: source}``, the latest non-NULL ``source`` at or before each row of its series.

    Each segment is filled alone; where it begins with NULLs, they take the
    last value that earlier segments hand on, from a table with one row per segment.
    """
    t = F.col(time_col)
    rows = df.withColumn("_seg", floor_time(t, step_seconds(step) * segment_steps))
    ends = rows.groupBy(*keys, "_seg").agg(*[F.max_by(source, F.when(F.col(source).isNotNull(), t)).alias(f"_last_{new}") for new, source in values.items()])
    earlier = Window.partitionBy(*keys).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(*keys, "_seg", *[F.last(f"_last_{new}", ignorenulls=True).over(earlier).alias(f"_last_{new}") for new in values])
    running = Window.partitionBy(*keys, "_seg").orderBy(time_col).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({f"_now_{new}": F.last(source, ignorenulls=True).over(running) for new, source in values.items()})
    return rows.join(ends, [*keys, "_seg"]).select(*df.columns, *[F.coalesce(f"_now_{new}", f"_last_{new}").alias(new) for new in values])


def decompose(series: DataFrame, keys: Sequence[str], position: str, value: str, period: int) -> DataFrame:
    """Add the additive parts ``trend``, ``seasonal`` and ``resid`` of ``value`` to each row.

    ``position`` numbers each series from 0 and ``value`` has no NULLs. The
    trend is the centred mean over one period (an even period takes half of
    each outermost row); at both ends it goes on along the least-squares line
    through the nearest ``period`` such means. The seasonal part is the mean
    of what the trend leaves per place in the period, less the mean of all
    places. Series shorter than two periods get NULL parts.
    """
    half, i = period // 2, F.col(position)
    lengths = series.groupBy(*keys).agg((F.max(position) + 1).alias("_len"))
    blocks = block_series(series.join(lengths, list(keys)).where(F.col("_len") >= 2 * period), keys, position, half, half)
    w = Window.partitionBy(*keys, "_blk").orderBy(position)
    means = [F.avg(value).over(w.rowsBetween(-half + even, half - (1 - even))) for even in (0, 1)] if period % 2 == 0 \
        else [F.avg(value).over(w.rowsBetween(-half, half))] * 2
    inner = (i >= half) & (i < F.col("_len") - half)
    rows = cut_lineage(blocks.withColumn("_mean", F.when(inner, (means[0] + means[1]) / 2)).where("_own").drop("_blk", "_own"), "trend")

    from_end = i - F.col("_len")
    head, tail = F.when(i < half + period, F.col("_mean")), F.when(from_end >= -half - period, F.col("_mean"))
    lines = rows.groupBy(*keys).agg(F.regr_slope(head, i).alias("_hs"), F.regr_intercept(head, i).alias("_hi"),
                                    F.regr_slope(tail, from_end).alias("_ts"), F.regr_intercept(tail, from_end).alias("_ti"))
    trend = F.coalesce("_mean", F.when(i < half, F.col("_hs") * i + F.col("_hi")).otherwise(F.col("_ts") * from_end + F.col("_ti")))
    rows = rows.join(lines, list(keys)).select(*series.columns, trend.alias("trend"), F.pmod(i, F.lit(period)).alias("_phase"))
    phases = rows.groupBy(*keys, "_phase").agg(F.avg(F.col(value) - F.col("trend")).alias("_s"))
    phases = phases.select(*keys, "_phase", (F.col("_s") - F.avg("_s").over(Window.partitionBy(*keys))).alias("seasonal"))
    whole = rows.join(phases, [*keys, "_phase"]).select(*series.columns, "trend", "seasonal", (F.col(value) - F.col("trend") - F.col("seasonal")).alias("resid"))
    short = series.join(lengths.where(F.col("_len") < 2 * period).select(*keys), list(keys), "left_semi")
    return whole.unionByName(short, allowMissingColumns=True)


def linear_trend(df: DataFrame, keys: Sequence[str], t: str, col: str) -> DataFrame:
    """Least-squares slope and intercept of ``col`` against ``t`` per series (NULL without spread in t)."""
    g = df.where(F.col(t).isNotNull() & F.col(col).isNotNull()).groupBy(*keys).agg(
        F.count("*").alias("n"), F.regr_slope(col, t).alias("slope"), F.regr_intercept(col, t).alias("intercept"),
        F.min(t).alias("_lo"), F.max(t).alias("_hi"))
    varied = F.col("_lo") < F.col("_hi")
    return g.select(*keys, "n", F.when(varied, F.col("slope")).alias("slope"),
                    F.when(varied, F.col("intercept")).alias("intercept"))


def sessions(df: DataFrame, keys: Sequence[str], ts: str, source: str, gap_seconds: int) -> DataFrame:
    """Stretches of each series without a pause of more than ``gap_seconds``.

    Returns keys, session_no (from 1, by time), session_start, session_end,
    sources (different values of ``source``) and seconds (different clock
    seconds with a row). Rows are summed up in buckets as long as the gap, in
    which no pause can be too long, so only one row per bucket is put in order.
    """
    rows = df.where(F.col(ts).isNotNull()).groupBy(*keys, floor_time(F.col(ts), gap_seconds).alias("_bucket"), floor_time(F.col(ts), 1).alias("_second"))
    seconds = rows.agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.collect_set(source).alias("_sources"))
    union = F.array_distinct(F.flatten(F.collect_set("_sources"))).alias("_sources")
    buckets = seconds.groupBy(*keys, "_bucket").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"), union, F.count("*").alias("_n"))
    series = Window.partitionBy(*keys).orderBy("_bucket")
    pause = F.timestamp_diff("MICROSECOND", F.lag("_last").over(series), F.col("_first"))
    buckets = buckets.withColumn("_new", F.when(pause <= gap_seconds * 1_000_000, 0).otherwise(1))
    numbered = buckets.withColumn("session_no", F.sum("_new").over(series.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return numbered.groupBy(*keys, "session_no").agg(F.min("_first").alias("session_start"), F.max("_last").alias("session_end"), union, F.sum("_n").alias("seconds")).select(
        *keys, "session_no", "session_start", "session_end", F.size("_sources").cast("bigint").alias("sources"), "seconds")


def _lag_products(keys: Sequence[str], position: str, value: str, lags: int):
    """The sums of products of a block's own rows with those ``0 .. lags - 1`` places later."""
    def work(block: pa.Table) -> pa.Table:
        block = block.sort_by(position)
        x, own = block.column(value).to_numpy(), block.column("_own").to_numpy()
        size = 1 << (len(x) + lags).bit_length()
        sums = np.fft.irfft(np.conj(np.fft.rfft(np.where(own, x, 0), size)) * np.fft.rfft(x, size), size)[:lags]
        first = {k: block.column(k).slice(0, 1) for k in keys}
        return pa.table(first | {"sums": pa.array([sums], pa.list_(pa.float64()))})

    return work


def autocorrelation(series: DataFrame, keys: Sequence[str], position: str, value: str, lags: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(keys, lag, r) of each series for lags from 0 up to ``lags``: its products with itself so much later, over its squares.

    ``position`` numbers each series and ``value`` has no NULLs; its mean is
    taken off. Series are cut into blocks, each padded with the rows that the
    lags reach; a task multiplies one block by Fourier transform, and the
    blocks' sums are added up. ``r`` is rounded to nine decimals, which is
    beyond the transform's errors, and NULL for a constant series.
    """
    ship_package(series.sparkSession)
    means = series.groupBy(*keys).agg(F.avg(value).alias("_mean"), F.min(value).alias("_low"), F.max(value).alias("_high"))
    even = series.join(means, list(keys)).select(*keys, position, F.when(F.col("_low") == F.col("_high"), 0.0).otherwise(F.col(value) - F.col("_mean")).alias(value))
    blocks = block_series(even, keys, position, 0, lags, block_rows)
    types = ", ".join(f"{k} {dict(series.dtypes)[k]}" for k in keys)
    sums = blocks.groupBy(*keys, "_blk").applyInArrow(_lag_products(keys, position, value, lags + 1), f"{types}, sums array<double>")
    added = sums.select(*keys, F.posexplode("sums").alias("lag", "s")).groupBy(*keys, "lag").agg(F.sum("s").alias("s"))
    whole = F.sum(F.when(F.col("lag") == 0, F.col("s"))).over(Window.partitionBy(*keys))
    return added.select(*keys, "lag", F.round(F.when(whole > 0, F.col("s") / whole), 9).alias("r"))


def repeat_after(correlations: DataFrame, keys: Sequence[str], longest: Column, share: float = 0.8) -> DataFrame:
    """(keys, lag, r): the lag after which each series repeats itself, from the rows of :func:`autocorrelation`.

    Peaks are positive and no lower than their neighbours. The smallest lag up
    to ``longest`` counts whose peak has at least ``share`` of the highest one.
    """
    near = Window.partitionBy(*keys).orderBy("lag")
    r, lag = F.col("r"), F.col("lag")
    is_peak = (lag >= 1) & (lag <= longest) & (r > 0) & (r >= F.lag("r").over(near)) & (r >= F.coalesce(F.lead("r").over(near), F.lit(0.0)))
    peaks = correlations.withColumn("_peak", is_peak).where("_peak")
    high = peaks.withColumn("_top", F.max("r").over(Window.partitionBy(*keys))).where(r >= share * F.col("_top"))
    return high.groupBy(*keys).agg(F.min(F.struct("lag", "r")).alias("_first")).select(*keys, "_first.lag", "_first.r")
