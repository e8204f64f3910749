"""Monthly forecasts of products, brands and the total that add up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.operators.reconcile import forecast_members, reconcile
from ordercast.plans import monthly
from ordercast.session import materialize
from ordercast.sources import tables


def reconciled_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast each level for the three months after the latest one, then make the levels add up.

    A product belongs to the brand of its first catalogue row (by ``sku_code``); products without
    a brand are left out.
    """
    brands = tables.load_table(spark, root, "sku_master").groupBy(F.col("sku_name").alias("SkuName")).agg(
        F.min_by("brand", "sku_code").alias("brand")).where("brand IS NOT NULL")
    demand = materialize(monthly.monthly_features_frame(spark, root).join(brands, "SkuName").select(
        "brand", F.col("SkuName").alias("member"), "OrderDate", "NoOfPItems"))
    by_brand = materialize(demand.groupBy(F.col("brand").alias("member"), "OrderDate").agg(
        F.sum("NoOfPItems").alias("NoOfPItems")))
    overall = by_brand.groupBy(F.lit("all").alias("member"), "OrderDate").agg(F.sum("NoOfPItems").alias("NoOfPItems"))
    products, per_brand, total = (materialize(forecast_members(rows, keys, "OrderDate", "NoOfPItems")) for rows, keys in (
        (demand, ["brand", "member"]), (by_brand, ["member"]), (overall, ["member"])))
    latest = F.broadcast(by_brand.agg(F.max("OrderDate").alias("_latest")))
    return reconcile(products, per_brand, total.drop("member")).crossJoin(latest).select(
        "level", "member", "step", F.last_day(F.add_months("_latest", F.col("step"))).alias("ds"), "n_products",
        "base", "yhat")
