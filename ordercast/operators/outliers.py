"""Interquartile fences per series and the cleaned/outlier split."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FENCE_MULTIPLIER = 1.5


def iqr_fences(df: DataFrame, keys, target: str, k: float = FENCE_MULTIPLIER) -> DataFrame:
    """Per series: n_rows, exact linear quartiles, IQR and fences ``q -/+ k*IQR``.

    ``percentile`` keeps one count per distinct value, so memory follows the
    number of distinct values in a series (months of demand), not its rows.
    """
    q = F.percentile(target, F.array(F.lit(0.25), F.lit(0.75)))
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    return out.select(*keys, "n_rows", q1.alias("q1"), q3.alias("q3"), (q3 - q1).alias("iqr"),
                      (q1 - k * (q3 - q1)).alias("lower"), (q3 + k * (q3 - q1)).alias("upper"))


def split_outliers(df: DataFrame, keys, target: str, k: float = FENCE_MULTIPLIER,
                   min_rows: int = 3, label: str = "dataset") -> DataFrame:
    """Label rows 'cleaned' (inside the fences, bounds included) or 'outliers'.

    Null targets and every row of a series shorter than ``min_rows`` are
    outliers.  Quartiles are window aggregates over the series, so no join
    back to a fence table is needed.
    """
    g = Window.partitionBy(*keys)
    q = F.percentile(target, F.array(F.lit(0.25), F.lit(0.75))).over(g)
    n = F.count(F.lit(1)).over(g)
    with_q = df.withColumn("_q", q).withColumn("_n", n)
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    inside = F.col(target).between(q1 - k * (q3 - q1), q3 + k * (q3 - q1))
    cleaned = (F.col("_n") >= min_rows) & F.coalesce(inside, F.lit(False))
    return (with_q.withColumn(label, F.when(cleaned, F.lit("cleaned")).otherwise(F.lit("outliers")))
            .drop("_q", "_n"))
