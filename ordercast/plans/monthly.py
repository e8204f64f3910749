"""Monthly feature job and the order-line cleaning jobs it is made of.

Plan of ``monthly_features`` at scale: one scan of the raw lines (only the
seven needed columns), one hash aggregate on the full line for
de-duplication, one partial aggregate per (series, month), then a single
shuffle by series for gap filling, lags and rolling windows.  The holiday
calendar is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordercast.operators import cleaning
from ordercast.operators.features import (add_calendar, add_holiday_flag, add_lags, add_rolling,
                                          holiday_dates)
from ordercast.operators.resample import keep_long_series, resample_demand
from ordercast.session import materialize, stable_dir
from ordercast.sources import tables
from ordercast.sources.snapshots import replace_table

FEATURE_TABLE_COLUMNS = ["OrderDate", "NoOfPItems", "Month", "Year", "Quarter", "IsHoliday",
                         "Lag1", "Lag2", "RollingMean", "RollingStd"]


def build_feature_table(demand: DataFrame, holidays: DataFrame, key: str = "SkuName",
                        n_lags: int = 2, window: int = 3, min_rows: int | None = None,
                        include_current: bool = True, country: str = "PK",
                        keys=None) -> DataFrame:
    """Monthly demand -> feature table (calendar, holiday, lags, rolling).

    Series are identified by ``key`` (or several columns in ``keys``);
    those shorter than ``min_rows`` (default ``n_lags + 1``) are dropped.
    """
    keys = list(keys) if keys else [key]
    min_rows = n_lags + 1 if min_rows is None else min_rows
    kept = keep_long_series(demand, keys, min_rows)
    feats = add_calendar(kept, "OrderDate")
    feats = add_holiday_flag(feats, "OrderDate", holidays, country)
    feats = add_lags(feats, keys, "OrderDate", "NoOfPItems", n_lags)
    feats = add_rolling(feats, keys, "OrderDate", "NoOfPItems", window, include_current)
    return feats.select(*keys, *FEATURE_TABLE_COLUMNS)


def monthly_feature_table(raw: DataFrame, holidays: DataFrame, include_current: bool = True,
                          freq: str = "month") -> DataFrame:
    """Raw order lines -> dense feature table, monthly by default, keyed by (SkuName, OrderDate)."""
    tables.require_columns(raw, tables.ORDER_LINE_COLUMNS)
    lines = cleaning.model_ready_lines(raw)
    demand = resample_demand(lines, ["SkuName"], "OrderDate", "NoOfPItems", freq)
    return build_feature_table(demand, holidays, include_current=include_current)


# -- jobs over a folder of tables ----------------------------------------------------------

def clean_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed raw lines without blank rows, null tokens turned into nulls."""
    return cleaning.scrub_order_lines(tables.po_lines(spark, root))


def typed_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Scrubbed lines with numeric quantities and parsed order timestamps."""
    return cleaning.type_order_lines(clean_order_lines(spark, root))


def dedup_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """One line per group of typed lines equal in all five business values."""
    return cleaning.dedup_order_lines(typed_order_lines(spark, root))


def monthly_demand(spark: SparkSession, root: str) -> DataFrame:
    return _demand(spark, root, "month")


def weekly_demand(spark: SparkSession, root: str) -> DataFrame:
    return _demand(spark, root, "week")


def quarterly_demand(spark: SparkSession, root: str) -> DataFrame:
    return _demand(spark, root, "quarter")


def _demand(spark: SparkSession, root: str, freq: str) -> DataFrame:
    lines = cleaning.model_ready_lines(tables.po_lines(spark, root))
    return resample_demand(lines, ["SkuName"], "OrderDate", "NoOfPItems", freq)


def daily_demand(spark: SparkSession, root: str) -> DataFrame:
    """Quantity and line count per product and order day (days with lines only)."""
    lines = cleaning.model_ready_lines(tables.po_lines(spark, root))
    return (lines.groupBy("SkuName", F.to_date("OrderDate").alias("order_day"))
            .agg(F.sum("NoOfPItems").alias("NoOfPItems"), F.count(F.lit(1)).alias("n_lines")))


def monthly_features_frame(spark: SparkSession, root: str, include_current: bool = True) -> DataFrame:
    """The monthly feature table as a lazy plan (no sink)."""
    return monthly_feature_table(tables.po_lines(spark, root),
                                 tables.load_table(spark, root, "holidays"),
                                 include_current=include_current)


def counted_demand(raw: DataFrame) -> DataFrame:
    """Demand per product and month, with the repeated and incomplete lines that were removed."""
    typed = cleaning.type_order_lines(cleaning.scrub_order_lines(raw))
    lines = typed.groupBy(*cleaning.BUSINESS).agg(F.count(F.lit(1)).alias("copies"))
    complete = ~cleaning.any_null(cleaning.BUSINESS)
    return lines.groupBy("SkuName", F.last_day("OrderDate").alias("OrderDate")).agg(
        F.sum(F.when(complete, F.col("NoOfPItems"))).alias("NoOfPItems"),
        F.sum(F.col("copies") - 1).alias("duplicate_rows"), F.count_if(~complete).alias("incomplete_rows"))


def monthly_features(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Replace the monthly feature table in ``store`` and return it.

    The numbers of duplicate and incomplete lines removed are kept with the table.
    """
    store = store or stable_dir(spark, "feature_tables", root)
    removed = Observation()
    months = materialize(counted_demand(tables.po_lines(spark, root)).observe(
        removed, *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("duplicate_rows", "incomplete_rows")]))
    demand = resample_demand(months.where("NoOfPItems IS NOT NULL"), ["SkuName"], "OrderDate", "NoOfPItems")
    feats = build_feature_table(demand, tables.load_table(spark, root, "holidays"))
    return replace_table(feats, f"{store}/monthly_features", **removed.get)


def weekly_features(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Replace the weekly feature table in ``store`` and return it; weeks end on Sunday."""
    store = store or stable_dir(spark, "feature_tables", root)
    feats = monthly_feature_table(tables.po_lines(spark, root), tables.load_table(spark, root, "holidays"),
                                  freq="week")
    return replace_table(feats, f"{store}/weekly_features")


def monthly_features_no_leak(spark: SparkSession, root: str) -> DataFrame:
    """Feature table whose rolling statistics cover earlier months only."""
    return monthly_features_frame(spark, root, include_current=False)


def brand_monthly_features(spark: SparkSession, root: str) -> DataFrame:
    """Monthly feature table keyed by catalogue brand instead of product name.

    Lines are first summed per (product, month), so the join to the catalogue
    carries one row per product-month, never the raw lines of a hot product.
    """
    lines = cleaning.model_ready_lines(tables.po_lines(spark, root))
    catalogue = tables.load_table(spark, root, "sku_master").select(
        F.col("sku_name").alias("SkuName"), "brand")
    brand_demand = brand_month_demand(lines, catalogue)
    feats = build_feature_table(brand_demand.withColumnRenamed("brand", "SkuName"),
                                tables.load_table(spark, root, "holidays"))
    return feats.withColumnRenamed("SkuName", "brand")


def brand_month_demand(lines: DataFrame, catalogue: DataFrame, freq: str = "month") -> DataFrame:
    from ordercast.operators.resample import demand_by_period, fill_period_gaps
    from ordercast.functions.calendar import period_end
    by_product = demand_by_period(lines, ["SkuName"], "OrderDate", "NoOfPItems", freq)
    with_brand = by_product.join(catalogue, "SkuName", "inner")
    by_brand = with_brand.groupBy("brand", "_period").agg(F.sum("NoOfPItems").alias("NoOfPItems"))
    dense = fill_period_gaps(by_brand, ["brand"], "_period", freq, zero_cols=("NoOfPItems",))
    return dense.select("brand", period_end(F.col("_period"), freq).alias("OrderDate"),
                        F.col("NoOfPItems").cast("double").alias("NoOfPItems"))


def quarantine_bad_lines(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every raw line the monthly job sets aside, with its reason, as a table beside the features."""
    store = store or stable_dir(spark, "feature_tables", root)
    return replace_table(cleaning.quarantine_order_lines(tables.po_lines(spark, root)), f"{store}/quarantine")


def load_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row of run statistics for the monthly feature job's stages.

    The lines are read once and counted per distinct typed line.  A series has a row for
    every month from its first to its last, so its feature rows follow from those two.
    """
    lines = cleaning.staged_lines(tables.po_lines(spark, root)).groupBy("stage", *cleaning.BUSINESS).agg(
        F.count(F.lit(1)).alias("n"))
    complete = ~cleaning.any_null(cleaning.BUSINESS)
    month = F.when(complete, F.year("OrderDate") * 12 + F.month("OrderDate"))
    series = lines.groupBy("stage", "SkuName").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct"), F.count_if(complete).alias("kept"),
        (F.max(month) - F.min(month) + 1).alias("months"))
    typed, long = F.col("stage") == "typed", F.col("months") >= 3
    series = series.withColumn("months", F.when(typed, F.col("months")))

    def total(value, where=F.lit(True)):
        return F.coalesce(F.sum(F.when(where, value)), F.lit(0)).cast("bigint")

    return series.agg(
        total(F.col("n")).alias("input_rows"),
        total(F.col("n"), F.col("stage") == "blank").alias("blank_rows"),
        total(F.col("n"), F.col("stage") == "bad_quantity").alias("bad_quantity_rows"),
        total(F.col("n") - F.col("distinct"), typed).alias("duplicate_rows"),
        total(F.col("distinct") - F.col("kept"), typed).alias("incomplete_rows"),
        total(F.col("kept"), typed).alias("kept_lines"),
        F.count_if(long).alias("series_kept"), F.count_if(~long).alias("series_short"),
        total(F.col("months"), long).alias("feature_rows"))


def sku_name_stems(spark: SparkSession, root: str) -> DataFrame:
    """File-safe stem of each catalogue product name, as used in model names."""
    from ordercast.functions.text import file_stem
    sku = tables.load_table(spark, root, "sku_master")
    return sku.select("sku_code", "sku_name", file_stem(F.col("sku_name")).alias("stem"))

