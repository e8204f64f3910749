"""Aggregation of lines into periods and gap filling inside each series.

Gap filling never joins against a calendar: each series' rows are ordered
by period inside its own window partition, and every row emits itself plus
the empty periods up to the next row (``lead`` + ``sequence`` + ``explode``).
The input to that window is already aggregated to one row per series and
period, so a series' partition is bounded by its calendar span, not by its
line count, and a hot product costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordercast.functions.calendar import period_end, period_start

_MONTHS_PER = {"month": 1, "quarter": 3, "year": 12}
_DAYS_PER = {"day": 1, "week": 7}


def demand_by_period(lines: DataFrame, keys, time: str, target: str, freq: str,
                     start_col: str = "_period", extra_aggs: dict | None = None) -> DataFrame:
    """Sum ``target`` per series and period (partial aggregation map-side)."""
    aggs = [F.sum(target).alias(target)]
    for name, expr in (extra_aggs or {}).items():
        aggs.append(expr.alias(name))
    return (lines.withColumn(start_col, period_start(F.col(time), freq))
            .groupBy(*keys, start_col).agg(*aggs))


def _periods_between(later, earlier, freq: str):
    if freq in _MONTHS_PER:
        return (F.months_between(later, earlier).cast("int") / _MONTHS_PER[freq]).cast("int")
    return (F.datediff(later, earlier) / _DAYS_PER[freq]).cast("int")


def _shift(start, k, freq: str):
    if freq in _MONTHS_PER:
        return F.add_months(start, k * _MONTHS_PER[freq])
    return F.date_add(start, k * _DAYS_PER[freq])


def fill_period_gaps(df: DataFrame, keys, start_col: str, freq: str,
                     zero_cols=(), carry_cols=()) -> DataFrame:
    """Give each series every period from its first to its last, both included.

    ``df`` holds at most one row per series and period start.  Inserted
    periods get 0 in ``zero_cols`` and the previous row's value in
    ``carry_cols`` (forward fill); other columns become null.
    """
    w = Window.partitionBy(*keys).orderBy(start_col)
    nxt = F.lead(start_col).over(w)
    gap = F.coalesce(_periods_between(nxt, F.col(start_col), freq), F.lit(1))
    expanded = (df.withColumn("_gap", gap)
                .withColumn("_k", F.explode(F.sequence(F.lit(0), F.col("_gap") - 1))))
    filler = F.col("_k") > 0
    others = [c for c in df.columns if c not in set(keys) | {start_col}]
    cols = {}
    for c in others:
        if c in zero_cols:
            cols[c] = F.when(filler, F.lit(0).cast(df.schema[c].dataType)).otherwise(F.col(c))
        elif c in carry_cols:
            cols[c] = F.col(c)
        else:
            cols[c] = F.when(~filler, F.col(c))
    return expanded.select(*keys, _shift(F.col(start_col), F.col("_k"), freq).alias(start_col),
                           *[cols[c].alias(c) for c in others])


def resample_demand(lines: DataFrame, keys, time: str, target: str, freq: str = "month",
                    label: str | None = None) -> DataFrame:
    """Gap-free per-series demand by period, labelled by the period's last day.

    Periods with no lines inside a series' own span get 0.  ``label`` names
    the output date column (default: ``time``).
    """
    label = label or time
    by_period = demand_by_period(lines, keys, time, target, freq)
    dense = fill_period_gaps(by_period, keys, "_period", freq, zero_cols=(target,))
    return dense.select(*keys, period_end(F.col("_period"), freq).alias(label),
                        F.col(target).cast("double").alias(target))


def keep_long_series(df: DataFrame, keys, min_rows: int, time: str | None = None) -> DataFrame:
    """Keep series with at least ``min_rows`` rows (windowed count, no join)."""
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return df.withColumn("_n", n).filter(F.col("_n") >= min_rows).drop("_n")
