"""Point-of-sale scan jobs and approximate statistics for very long series.

Approximate queries use Spark's sketches (``percentile_approx`` -
Greenwald-Khanna summaries, and HyperLogLog++ for ``approx_count_distinct``),
whose memory per group is fixed however many rows a group holds, and which
merge map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.operators import cleaning
from ordercast.operators.resample import fill_period_gaps
from ordercast.plans import monthly
from ordercast.sources import tables

# Rank accuracy of percentile sketches: relative rank error about 1 / accuracy.
SKETCH_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01

SCAN_COLUMNS = ("scan_id", "item_id", "ts", "units", "store_code", "channel")


def scrub_scans(scans: DataFrame) -> DataFrame:
    """Drop scans without a time, NaN units as null, one row per scan_id.

    Resent scans are copies, so any row of a scan_id represents it; the
    de-duplication is a hash aggregate with map-side combine.
    """
    typed = scans.filter(F.col("ts").isNotNull()).withColumn(
        "units", F.when(~F.isnan("units"), F.col("units")))
    firsts = [F.first(c).alias(c) for c in SCAN_COLUMNS if c != "scan_id"]
    return typed.groupBy("scan_id").agg(*firsts).select(*SCAN_COLUMNS)


def clean_scan_events(spark: SparkSession, root: str) -> DataFrame:
    """Scans with a time, NaN units as null, each resent scan kept once."""
    return scrub_scans(tables.load_table(spark, root, "scan_events"))


def scan_daily_demand(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free daily net units and scan counts per item."""
    return _daily_scans(spark, root, ["item_id"], "units")


def scan_store_daily_demand(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free daily net units and scan counts per item and store."""
    return _daily_scans(spark, root, ["item_id", "store_code"], "net_units")


def _daily_scans(spark: SparkSession, root: str, keys: list[str], total: str) -> DataFrame:
    scans = clean_scan_events(spark, root).filter(F.col("item_id").isNotNull())
    per_day = scans.groupBy(*keys, F.to_date("ts").alias("day")).agg(
        F.coalesce(F.sum("units"), F.lit(0.0)).alias(total), F.count(F.lit(1)).alias("n_scans"))
    return fill_period_gaps(per_day, keys, "day", "day", zero_cols=(total, "n_scans"))


def ordered_vs_sold(spark: SparkSession, root: str) -> DataFrame:
    """Ordered and sold units per catalogue product and month.

    Both sides are summed per month before they meet the catalogue.  ``ordered`` or
    ``sold`` is null in a month without orders or scans.
    """
    catalogue = tables.load_table(spark, root, "sku_master")
    codes = catalogue.groupBy(F.col("sku_name").alias("SkuName")).agg(F.min("sku_code").alias("sku_code"))
    ordered = (monthly.daily_demand(spark, root)
               .groupBy("SkuName", F.last_day("order_day").alias("month_end"))
               .agg(F.sum("NoOfPItems").alias("ordered")).join(codes, "SkuName")
               .groupBy("sku_code", "month_end").agg(F.sum("ordered").alias("ordered")))
    sold = (clean_scan_events(spark, root)
            .groupBy(F.col("item_id").alias("sku_code"), F.last_day("ts").alias("month_end"))
            .agg(F.coalesce(F.sum("units"), F.lit(0.0)).alias("sold"))
            .join(catalogue, "sku_code", "left_semi"))
    return ordered.join(sold, ["sku_code", "month_end"], "full")


def approx_scan_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimates of the median and 90th percentile of units per scan, per item."""
    scans = clean_scan_events(spark, root).filter(
        F.col("item_id").isNotNull() & F.col("units").isNotNull())
    q = F.percentile_approx("units", [0.5, 0.9], SKETCH_ACCURACY)
    out = scans.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_scans"), q.alias("_q"))
    return out.select("item_id", "n_scans", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"))


def approx_outlier_fences(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based interquartile fences of daily demand per product."""
    daily = monthly.daily_demand(spark, root)
    q = F.percentile_approx("NoOfPItems", [0.25, 0.75], SKETCH_ACCURACY)
    out = daily.groupBy("SkuName").agg(F.count(F.lit(1)).alias("n_days"), q.alias("_q"))
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    return out.select("SkuName", "n_days", q1.alias("q1"), q3.alias("q3"),
                      (q1 - 1.5 * (q3 - q1)).alias("lower"), (q3 + 1.5 * (q3 - q1)).alias("upper"))


def approx_distinct_products(spark: SparkSession, root: str) -> DataFrame:
    """Lines and an HLL estimate of distinct products per order month."""
    typed = cleaning.type_order_lines(cleaning.scrub_order_lines(tables.po_lines(spark, root)))
    lines = typed.filter(F.col("OrderDate").isNotNull() & F.col("SkuName").isNotNull())
    return lines.groupBy(F.last_day("OrderDate").alias("month_end")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.approx_count_distinct("SkuName", DISTINCT_RSD).alias("n_products"))
