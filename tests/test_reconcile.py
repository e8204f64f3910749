"""Reconciled forecasts equal a constrained least-squares solution."""

from __future__ import annotations

import numpy as np

from ordercast.operators.reconcile import own_forecast, reconcile

PRODUCTS, OTHERS = "brand string, member string, step int, base double", "member string, step int, base double"


def test_single_product_meets_its_brand_and_total(spark):
    rows = reconcile(spark.createDataFrame([("b", "p", 1, 10.0)], PRODUCTS),
                     spark.createDataFrame([("b", 1, 13.0)], OTHERS),
                     spark.createDataFrame([(1, 13.0)], "step int, base double")).collect()
    assert {r.level: round(r.yhat, 9) for r in rows} == {"product": 12.0, "brand": 12.0, "total": 12.0}


def test_forecasts_are_the_nearest_that_add_up(spark):
    rng = np.random.default_rng(4)
    brand_of = np.array([0, 0, 0, 1, 2, 2])
    base = rng.uniform(1, 50, size=6 + 3 + 1)
    sums = np.vstack([np.eye(6), [brand_of == b for b in range(3)], np.ones(6)]).astype(float)
    sizes = sums.sum(axis=1)
    root = np.sqrt(1 / sizes)
    nearest = sums @ np.linalg.lstsq(sums * root[:, None], base * root, rcond=None)[0]
    got = reconcile(
        spark.createDataFrame([(f"b{b}", f"p{i}", 2, float(base[i])) for i, b in enumerate(brand_of)], PRODUCTS),
        spark.createDataFrame([(f"b{b}", 2, float(base[6 + b])) for b in range(3)], OTHERS),
        spark.createDataFrame([(2, float(base[9]))], "step int, base double"))
    found = {r.member: (r.n_products, r.yhat) for r in got.collect()}
    members = [f"p{i}" for i in range(6)] + ["b0", "b1", "b2", "all"]
    assert np.allclose([found[m] for m in members], np.column_stack([sizes, nearest]))


def test_own_forecast_is_the_middle_of_four():
    months = np.r_[np.arange(12.0) * 10, np.arange(12.0) * 10 + 4]
    # Last year's months 4, 14, 24; the year before 0, 10, 20; means 89 and 59.
    assert np.allclose(own_forecast(months, 3), [(4 + 59) / 2, (14 + 59) / 2, (24 + 59) / 2])
    assert np.allclose(own_forecast(np.array([5.0]), 3), 5)
    spike = np.r_[np.full(23, 7.0), 700.0]
    assert (own_forecast(spike, 3) < 70).all()


def test_all_levels_add_up(spark, small_root):
    from pyspark.sql import functions as F
    from ordercast.plans.reconciled import reconciled_forecast
    sums = reconciled_forecast(spark, small_root).groupBy("step", "level").agg(
        F.sum("yhat").alias("yhat"), F.sum("n_products").alias("n")).collect()
    for step in (1, 2, 3):
        found = [(r.yhat, r.n) for r in sums if r.step == step]
        assert len(found) == 3 and np.allclose(found, found[0])
