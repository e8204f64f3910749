"""Forecasts of products, brands and the total, adjusted so that they add up."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercast.session import ship_package

#: Months of a season, and of half of one.
SEASON, HALF = 12, 6


def own_forecast(values: np.ndarray, steps: int) -> np.ndarray:
    """The middle of four simple forecasts, so that no unusual month decides alone.

    They are the same months one and two years before, and the means of the last half and whole
    year.  Where a series has no such earlier month, its nearest later season or its level counts.
    """
    half, whole = (np.full(steps, values[-n:].mean()) for n in (HALF, SEASON))
    last_year = np.resize(values[-SEASON:], steps) if len(values) >= SEASON else half
    before = np.resize(values[-2 * SEASON:-SEASON], steps) if len(values) >= 2 * SEASON else last_year
    return np.median([last_year, before, half, whole], axis=0)


def forecast_members(history: DataFrame, keys: list[str], time: str, target: str, steps: int = 3) -> DataFrame:
    """``base`` for the ``steps`` months after the latest month of all members.

    ``history`` has a row per member and month; months without one, up to that latest month,
    count as no demand.  A group holds one member's months, whatever the demand behind them.
    """
    latest = F.broadcast(history.agg(F.max(time).alias("_latest")))
    month = F.year(time) * 12 + F.month(time)
    ago = (F.year("_latest") * 12 + F.month("_latest") - month).cast("int")
    rows = history.crossJoin(latest).select(*keys, ago.alias("ago"), F.col(target).cast("double").alias("value"))
    columns = [*keys, "step", "base"]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        values = np.zeros(int(pdf["ago"].max()) + 1)
        np.add.at(values, len(values) - 1 - pdf["ago"].to_numpy(), pdf["value"].fillna(0.0).to_numpy())
        base = own_forecast(values, steps)
        return pd.DataFrame({**{k: pdf[k].iloc[0] for k in keys}, "step": np.arange(1, steps + 1), "base": base},
                            columns=columns)

    ship_package(history.sparkSession)
    return rows.groupBy(*keys).applyInPandas(run, ", ".join(f"{k} string" for k in keys) + ", step int, base double")


def reconcile(products: DataFrame, brands: DataFrame, total: DataFrame) -> DataFrame:
    """Add ``yhat``, the nearest forecasts to ``base`` that add up in each step.

    ``products`` has brand, member, step and base, ``brands`` member, step and base, ``total`` step
    and base.  Squared changes are weighed by one over the number of products, which gives the
    least-squares solution by sums alone: a brand's two estimates, its own and its products' sum,
    count alike; their total counts twice as much as the total's own forecast; what is left is
    spread evenly over the products.  Returns level, member, step, n_products, base and yhat.
    """
    summed = products.groupBy(F.col("brand").alias("member"), "step").agg(
        F.sum("base").alias("_sum"), F.count(F.lit(1)).alias("n_products"))
    middle = brands.join(summed, ["member", "step"]).withColumn("_mid", (F.col("base") + F.col("_sum")) / 2)
    overall = middle.groupBy("step").agg(F.sum("_mid").alias("_mids"), F.sum("n_products").alias("_n")).join(
        total.withColumnRenamed("base", "_total"), "step").withColumn(
        "_yhat", (F.col("_total") + 2 * F.col("_mids")) / 3)
    share = F.col("n_products") / F.col("_n") * (F.col("_yhat") - F.col("_mids"))
    # One row per step.
    adjusted = middle.join(F.broadcast(overall), "step").withColumn("yhat", F.col("_mid") + share)
    moved = adjusted.select(F.col("member").alias("brand"), "step",
                            ((F.col("yhat") - F.col("_sum")) / F.col("n_products")).alias("_move"))
    one = F.lit(1).cast("long")
    levels = [
        products.join(moved, ["brand", "step"]).select(
            F.lit("product").alias("level"), "member", "step", one.alias("n_products"), "base",
            (F.col("base") + F.col("_move")).alias("yhat")),
        adjusted.select(F.lit("brand").alias("level"), "member", "step", "n_products", "base", "yhat"),
        overall.select(F.lit("total").alias("level"), F.lit("all").alias("member"), "step",
                       F.col("_n").alias("n_products"), F.col("_total").alias("base"), F.col("_yhat").alias("yhat"))]
    return levels[0].unionByName(levels[1]).unionByName(levels[2])
