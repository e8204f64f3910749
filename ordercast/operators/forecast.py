"""Forecast assembly: future periods, series tails, blending and simple baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordercast.functions.metrics import mae as mae_expr
from ordercast.functions.metrics import rmse as rmse_expr

# Blend weights by model name: the trees take 0.7, the additive model 0.3.
DEFAULT_WEIGHTS = {"trees": 0.7, "additive": 0.3}


def blend(df: DataFrame, weights: dict[str, float] | None = None, out: str = "yhat") -> DataFrame:
    """Weighted blend of two prediction columns named by ``weights``.

    ``w1*a + w2*b`` where both exist; a lone model's prediction is used as
    it is (full weight); no prediction gives null.  Weights are bound to
    model names, so the order the models are given in does not matter.
    """
    weights = weights or DEFAULT_WEIGHTS
    if len(weights) != 2:
        raise ValueError("blend takes exactly two weighted prediction columns")
    (a, wa), (b, wb) = weights.items()
    both = F.col(a) * F.lit(wa) + F.col(b) * F.lit(wb)
    return df.withColumn(out, F.coalesce(both, F.col(a), F.col(b)))


def future_periods(df: DataFrame, keys, time: str, periods: int = 3, label: str = "ds"
                   ) -> DataFrame:
    """The next ``periods`` month ends after each series' last date, numbered by step."""
    last = df.groupBy(*keys).agg(F.max(time).alias("_last"))
    steps = last.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(periods))))
    return steps.select(*keys, F.col("step").cast("int").alias("step"),
                        F.last_day(F.add_months(F.col("_last"), F.col("step"))).alias(label))


def series_tail(df: DataFrame, keys, time: str, n: int = 3, recency: str = "recency"
                ) -> DataFrame:
    """Each series' last ``n`` rows, with recency 1 for the latest."""
    w = Window.partitionBy(*keys).orderBy(F.col(time).desc())
    return (df.withColumn(recency, F.row_number().over(w).cast("int"))
            .filter(F.col(recency) <= n))


def recursive_rolling(df: DataFrame, keys, time: str, target: str, periods: int = 3,
                      window: int = 3) -> DataFrame:
    """Forecast by repeatedly averaging the latest ``window`` values, feeding forecasts back.

    Only each series' last ``window`` rows are gathered (a bounded group);
    the recursion is unrolled into array expressions.
    """
    tail = series_tail(df, keys, time, window, "_r")
    grouped = tail.groupBy(*keys).agg(
        F.max(time).alias("_last"),
        F.transform(F.array_sort(F.collect_list(F.struct(F.col(time).alias("t"),
                                                         F.col(target).alias("v")))),
                    lambda x: x["v"]).alias("_vals"))
    vals = F.col("_vals")
    preds = []
    for _ in range(periods):
        recent = F.slice(F.concat(vals, F.array(*preds)) if preds else vals, -window, window)
        preds.append(F.aggregate(recent, F.lit(0.0), lambda acc, x: acc + x) / F.size(recent))
    out = grouped.select(*keys, "_last", F.array(*preds).alias("_p"))
    return out.select(*keys, F.posexplode("_p").alias("_i", "yhat"), "_last").select(
        *keys, (F.col("_i") + 1).cast("int").alias("step"),
        F.last_day(F.add_months(F.col("_last"), F.col("_i") + 1)).alias("ds"), "yhat")


def fold_errors(pred: DataFrame, keys, actual: str, predicted: str, fold: str = "fold"
                ) -> DataFrame:
    """MAE and RMSE per fold, then their unweighted means per series."""
    per_fold = pred.groupBy(*keys, fold).agg(mae_expr(actual, predicted).alias("_mae"),
                                             rmse_expr(actual, predicted).alias("_rmse"))
    return per_fold.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("n_folds"),
                                       F.avg("_mae").alias("mae"), F.avg("_rmse").alias("rmse"))


def last_value_backtest(folds: DataFrame, keys, target: str) -> DataFrame:
    """Predict each test row by its fold's last training value; report fold-mean errors."""
    w = (Window.partitionBy(*keys, "fold").orderBy("position")
         .rowsBetween(Window.unboundedPreceding, 0))
    last_train = F.last(F.when(F.col("role") == "train", F.col(target)), ignorenulls=True).over(w)
    pred = folds.withColumn("_pred", last_train).filter(F.col("role") == "test")
    return fold_errors(pred, keys, target, "_pred")
