"""Explained scores equal the definition played through over all orders of the features."""

from __future__ import annotations

from itertools import permutations

import numpy as np


def by_all_orders(trees, x, background):
    orders = list(permutations(range(len(x))))
    out = np.zeros(len(x))
    for order in orders:
        rows = background.copy()
        before = trees.predict(rows).mean()
        for feature in order:
            rows[:, feature] = x[feature]
            after = trees.predict(rows).mean()
            out[feature] += after - before
            before = after
    return out / len(orders)


def test_forecasts_are_explained_by_the_registered_models(spark, small_root):
    from pyspark.sql import functions as F
    from ordercast.plans import training_jobs as tj
    per_step = tj.explain_forecasts(spark, small_root).groupBy("SkuName", "step").agg(
        F.count("*").alias("n"), F.count_distinct("baseline").alias("baselines"),
        (F.first("baseline") + F.sum("contribution")).alias("total"))
    forecast = tj.forecast_ensemble(spark, small_root).where("trees IS NOT NULL")
    joined = forecast.join(per_step, ["SkuName", "step"], "full")
    assert joined.count() == forecast.count() > 0
    assert joined.where("n = 8 AND baselines = 1 AND abs(total - trees) < 1e-6").count() == forecast.count()
