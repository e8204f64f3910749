"""Data-freshness monitoring of delivered order-line files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.operators import cleaning
from ordercast.operators.resample import resample_demand
from ordercast.session import materialize
from ordercast.sources import tables


def months_late(order_ts: Column, loaded_at: Column) -> Column:
    """Calendar months from the order's month to the landing month."""
    return ((F.year(loaded_at) * 12 + F.month(loaded_at))
            - (F.year(order_ts) * 12 + F.month(order_ts)))


def is_late(order_ts: Column, loaded_at: Column, allowed_months: int = 1) -> Column:
    """A line is late when it lands more than ``allowed_months`` months after its order month."""
    return months_late(order_ts, loaded_at) > allowed_months


def late_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: lines, late lines, earliest order day and the largest delay in days."""
    typed = cleaning.type_order_lines(cleaning.scrub_order_lines(tables.po_lines(spark, root)))
    lines = typed.filter(F.col("OrderDate").isNotNull())
    late = is_late(F.col("OrderDate"), F.col("loaded_at"))
    return lines.groupBy("batch_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(late).alias("n_late"),
        F.min(F.to_date("OrderDate")).alias("earliest_order"),
        F.max(F.datediff(F.to_date("loaded_at"), F.to_date("OrderDate"))).cast("int")
        .alias("max_delay_days"))


def late_demand_estimate(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2024, 10, 15)
                         ) -> DataFrame:
    """The demand of the twelve months before ``as_of`` as it was reported then, and as it will be.

    Lines land months late.  How many have landed by a month's age is learned from the lines of
    older months; dividing by that share estimates the full demand.  ``actual`` is the demand
    known by now.  Every distinct line is read once and counts from its first landing.
    """
    asked = F.lit(as_of).cast("timestamp_ntz")
    typed = cleaning.drop_incomplete(cleaning.type_order_lines(cleaning.scrub_order_lines(tables.po_lines(spark, root))))
    lines = typed.groupBy(*cleaning.BUSINESS).agg(F.min("loaded_at").alias("landed"))
    early, age = F.col("landed") < asked, months_late(F.col("OrderDate"), asked)
    months = materialize(lines.groupBy(
        "SkuName", F.last_day("OrderDate").alias("OrderDate"), months_late(F.col("OrderDate"), F.col("landed")).alias("delay")
    ).agg(F.count_if(early).alias("early_lines"), F.sum(F.when(early, F.col("NoOfPItems"))).alias("reported"),
          F.sum("NoOfPItems").alias("actual")))
    delays = months.where(age > 12).groupBy("delay").agg(F.sum("early_lines").alias("n"))
    ages = spark.range(1, 13).select(F.col("id").cast("int").alias("age"))
    landed = ages.join(delays, F.lit(True), "left").groupBy("age").agg(
        F.try_divide(F.sum(F.when(F.col("delay") <= F.col("age"), F.col("n")).otherwise(0)), F.sum("n")).alias("completeness"))
    reported = resample_demand(months.where("early_lines > 0"), ["SkuName"], "OrderDate", "reported")
    actual = months.groupBy("SkuName", "OrderDate").agg(F.sum("actual").alias("actual"))
    return (reported.withColumn("age", age).join(landed, "age").join(actual, ["SkuName", "OrderDate"], "left").select(
        "SkuName", F.col("OrderDate").alias("month_end"), "reported", "completeness",
        F.try_divide("reported", "completeness").alias("estimate"), F.coalesce("actual", F.lit(0.0)).alias("actual")))
