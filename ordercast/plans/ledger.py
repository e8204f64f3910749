"""Daily ledger, daily panels and the global forecaster's sample preparation.

Plan shape: the ledger is a projection of the scrubbed lines plus a union of
filler days.  The panels read the lines once, summed per (product, day), and
shuffle those sums by series for gap filling.  Holdout flags, windows, scales and codes are
windows over that same series partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordercast.functions.metrics import FORECAST_QUANTILES, pinball
from ordercast.functions.text import parse_order_timestamp
from ordercast.operators import cleaning, panel, splits
from ordercast.operators.features import holiday_dates, recurring_holidays
from ordercast.session import materialize, run_dir
from ordercast.sources import tables

LEDGER_SCHEMA = T.StructType([
    T.StructField("order_date", T.DateType()), T.StructField("order_number", T.StringType()),
    T.StructField("product_id", T.StringType()), T.StructField("supplier", T.StringType()),
    T.StructField("quantity", T.DoubleType())])


def scrubbed_cells(spark: SparkSession, root: str) -> DataFrame:
    raw = tables.read_table(spark, tables.table_path(root, "po_lines"), tables.ORDER_LINE_CELLS)
    return cleaning.scrub_order_lines(raw)


def ledger_frame(spark: SparkSession, root: str) -> DataFrame:
    """The daily ledger as a lazy plan."""
    return panel.build_ledger(scrubbed_cells(spark, root))


def ledger_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The daily ledger summed per product and day."""
    return panel.ledger_by_day(panel.ledger_lines(scrubbed_cells(spark, root)))


def write_ledger_csv(ledger: DataFrame, path: str) -> DataFrame:
    """Write the ledger as CSV with a header, newest order_date first; read it back.

    Lines of one day are ordered by product and order, so that several tasks share a busy day.
    Quotes are doubled and cells may hold line breaks, so every text comes back as it was.
    """
    (ledger.orderBy(F.col("order_date").desc(), "product_id", "order_number")
     .write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return tables.csv_reader(ledger.sparkSession).schema(LEDGER_SCHEMA).csv(path)


def daily_ledger(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Scrubbed lines under canonical names on a gap-free calendar, written as CSV."""
    out_dir = out_dir or run_dir(spark, "daily_ledger")
    return write_ledger_csv(ledger_frame(spark, root), f"{out_dir}/ledger")


def daily_holiday_flags(spark: SparkSession, root: str, country: str = "PK") -> DataFrame:
    """Every day of the order history, flagged as a public holiday of ``country``."""
    scrubbed = cleaning.scrub_order_lines(tables.po_lines(spark, root))
    days = scrubbed.select(F.to_date(parse_order_timestamp(F.col("OrderDate"))).alias("d"))
    bounds = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    hol = holiday_dates(tables.load_table(spark, root, "holidays"), country)
    out = calendar.join(hol, "date", "left")
    return out.select("date",
                      F.when(F.col("n_holidays").isNotNull(), 1).otherwise(0).cast("int")
                      .alias("is_holiday"),
                      F.coalesce(F.col("n_holidays"), F.lit(0)).cast("int").alias("n_holidays"))


def coming_holidays(spark: SparkSession, root: str, first: dt.date = dt.date(2027, 1, 1),
                    last: dt.date = dt.date(2030, 12, 31), country: str = "PK") -> DataFrame:
    """Public holidays of ``country`` in years that the holiday table lacks, as holiday flags use them."""
    found = recurring_holidays(tables.load_table(spark, root, "holidays"), country)
    return found.where(F.col("date").between(first, last))


def daily_panel(spark: SparkSession, root: str) -> DataFrame:
    """Dense daily panel per product (filler rows form the ``No Product`` series)."""
    return panel.daily_panel(ledger_by_day(spark, root))


def brand_daily_panel(spark: SparkSession, root: str) -> DataFrame:
    """Dense daily panel per catalogue brand."""
    per_day = panel.brand_daily(ledger_by_day(spark, root), tables.load_table(spark, root, "sku_master"))
    return panel.daily_panel(materialize(per_day), "brand")


def _split(spark: SparkSession, root: str) -> DataFrame:
    """Kept products' panel with training flags, checkpointed once per job."""
    return materialize(splits.holdout_split(daily_panel(spark, root), "product_id"))


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Kept products' panel rows flagged training (on or before the global cutoff) or not."""
    return _split(spark, root)


def category_codes(spark: SparkSession, root: str) -> DataFrame:
    """Integer codes for products and suppliers seen in training; 0 means unseen."""
    return splits.category_codes(_split(spark, root))


def window_samples(spark: SparkSession, root: str) -> DataFrame:
    """History and horizon windows cut from training rows, with category codes."""
    split = _split(spark, root)
    codes = splits.category_codes(split)
    s = splits.window_samples(split, "product_id")
    s = splits.attach_code(s, codes, "product_id", "product_id", "product_code")
    s = splits.attach_code(s, codes, "supplier", "supplier", "supplier_code")
    return s.select("product_id", "origin_date", "history", "horizon", "history_length",
                    "horizon_length", "product_code", "supplier_code")


def validation_windows(spark: SparkSession, root: str) -> DataFrame:
    """One sample per kept product whose horizon is its last 14 panel days."""
    split = _split(spark, root)
    codes = splits.category_codes(split)
    s = splits.last_windows(split, "product_id")
    s = splits.attach_code(s, codes, "product_id", "product_id", "product_code")
    s = splits.attach_code(s, codes, "supplier", "supplier", "supplier_code")
    return s.select("product_id", "origin_date", "history", "horizon", "product_code",
                    "supplier_code")


def target_scales(spark: SparkSession, root: str) -> DataFrame:
    """Training mean and deviation of quantity per kept product."""
    return splits.target_scales(_split(spark, root), "product_id")


def quantile_loss_naive(spark: SparkSession, root: str) -> DataFrame:
    """Pinball loss of history quantiles used as flat forecasts of the validation horizons."""
    valid = splits.last_windows(_split(spark, root), "product_id")
    qs = spark.createDataFrame([(q,) for q in FORECAST_QUANTILES], "quantile double")
    per_q = valid.crossJoin(F.broadcast(qs)).withColumn(
        "pred", splits.array_quantile(F.col("history"), F.col("quantile")))
    pts = per_q.select("quantile", "pred", F.explode("horizon").alias("actual"))
    return (pts.groupBy("quantile")
            .agg(F.avg(pinball(F.col("actual"), F.col("pred"), F.col("quantile"))).alias("loss"),
                 F.count(F.lit(1)).alias("n_points")))


def panel_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row of counts for each data-preparation stage of the global forecaster."""
    per_day = ledger_by_day(spark, root)
    pnl = materialize(panel.daily_panel(per_day))
    split = materialize(splits.holdout_split(pnl, "product_id"))
    train = splits.window_samples(split, "product_id")
    valid = splits.last_windows(split, "product_id")
    parts = [
        per_day.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("ledger_rows")),
        pnl.agg(F.count_distinct("product_id").alias("panel_products"),
                F.count(F.lit(1)).alias("panel_rows")),
        split.agg(F.count_distinct("product_id").alias("kept_products"),
                  F.count_if(F.col("training")).alias("training_rows"),
                  F.count_if(~F.col("training")).alias("holdout_rows")),
        train.agg(F.count(F.lit(1)).alias("train_samples")),
        valid.agg(F.count(F.lit(1)).alias("validation_samples")),
    ]
    row = parts[0]
    for p in parts[1:]:
        row = row.crossJoin(p)
    return row.select(*[F.col(c).cast("bigint").alias(c) for c in (
        "ledger_rows", "panel_products", "panel_rows", "kept_products", "training_rows",
        "holdout_rows", "train_samples", "validation_samples")])
