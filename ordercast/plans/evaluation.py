"""Outlier split, backtest folds and forecast-assembly jobs on the monthly feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.operators import forecast, outliers, splits
from ordercast.plans.monthly import FEATURE_TABLE_COLUMNS, monthly_features_frame
from ordercast.session import run_dir
from ordercast.sources.sinks import write_parquet

KEY = "SkuName"


def outlier_fences(spark: SparkSession, root: str) -> DataFrame:
    """Interquartile fences of monthly demand per product."""
    return outliers.iqr_fences(monthly_features_frame(spark, root), [KEY], "NoOfPItems")


def outlier_split(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every feature row labelled cleaned or outliers, written partitioned by dataset."""
    out_dir = out_dir or run_dir(spark, "outlier_split")
    labelled = outliers.split_outliers(monthly_features_frame(spark, root), [KEY], "NoOfPItems")
    written = write_parquet(labelled, f"{out_dir}/split", partition_by=["dataset"])
    return written.select(KEY, *FEATURE_TABLE_COLUMNS, "dataset")


def series_folds(spark: SparkSession, root: str) -> DataFrame:
    """Expanding-window fold membership of each product's monthly rows."""
    folds = splits.time_series_folds(monthly_features_frame(spark, root), [KEY], "OrderDate")
    return folds.select(KEY, "fold", "OrderDate", "position", "role")


def naive_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Fold-mean MAE and RMSE of a last-value forecast per product."""
    folds = splits.time_series_folds(monthly_features_frame(spark, root), [KEY], "OrderDate")
    return forecast.last_value_backtest(folds, [KEY], "NoOfPItems").select(
        KEY, "n_folds", "mae", "rmse")


def blend_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """0.7/0.3 blend of two stand-in predictions (Lag1 and, for longer series, RollingMean)."""
    from pyspark.sql import Window
    feats = monthly_features_frame(spark, root)
    n = F.count(F.lit(1)).over(Window.partitionBy(KEY))
    preds = feats.select(KEY, "OrderDate", F.col("Lag1").alias("trees"),
                         F.when(n >= 4, F.col("RollingMean")).alias("additive"))
    return forecast.blend(preds)


def future_month_ends(spark: SparkSession, root: str) -> DataFrame:
    """The three month ends after each product's last month."""
    return forecast.future_periods(monthly_features_frame(spark, root), [KEY], "OrderDate", 3)


def series_tail(spark: SparkSession, root: str) -> DataFrame:
    """Each product's last three feature rows, most recent first."""
    tail = forecast.series_tail(monthly_features_frame(spark, root), [KEY], "OrderDate", 3)
    return tail.select(KEY, "OrderDate", "recency", *FEATURE_TABLE_COLUMNS[1:])


def recursive_rolling_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Three-step forecast by recursive three-month averaging."""
    return forecast.recursive_rolling(monthly_features_frame(spark, root), [KEY], "OrderDate",
                                      "NoOfPItems")
