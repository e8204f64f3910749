"""Model kernels and per-series training on planted signals."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from ordercast.operators import additive, boosting, training


def _months(n, start=(2020, 1)):
    y, m = start
    out = []
    for _ in range(n):
        nxt = dt.date(y + (m // 12), m % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def _days(dates):
    return np.array([(d - dt.date(1970, 1, 1)).days for d in dates], dtype=float)


def test_additive_recovers_line_and_season():
    dates = _months(60)
    d = _days(dates)
    t = np.arange(60)
    y = 100 + 2 * t + 10 * np.sin(2 * np.pi * d / additive.YEAR_DAYS)
    model = additive.fit(d[:48], y[:48], additive.n_changepoints(60))
    pred = additive.predict(model, d[48:])
    naive = np.full(12, y[47])
    assert np.mean(np.abs(pred - y[48:])) < 0.5 * np.mean(np.abs(naive - y[48:]))


def test_additive_handles_constant_and_zero_series():
    d = _days(_months(24))
    for y in (np.full(24, 7.0), np.zeros(24)):
        model = additive.fit(d, y, additive.n_changepoints(24))
        assert np.allclose(additive.predict(model, d), y, atol=1e-3)


def test_additive_slope_change():
    d = _days(_months(60))
    t = np.arange(60, dtype=float)
    y = np.where(t < 30, 50 + t, 80 + 4 * (t - 30))
    model = additive.fit(d[:54], y[:54], additive.n_changepoints(60))
    pred = additive.predict(model, d[54:])
    assert np.mean(np.abs(pred - y[54:])) < 10


def test_boosting_learns_step_of_month():
    months = np.tile(np.arange(1, 13), 5).astype(float)
    X = np.column_stack([months, np.zeros((60, 7))])
    y = np.where(months >= 7, 50.0, 10.0)
    pred = boosting.boost(X, y, np.ones((1, 60)), [100], [0.3], [3], [1])
    assert np.max(np.abs(pred[0] - y)) < 0.5


def test_stored_trees_reproduce_fit_and_ignore_padding():
    rng = np.random.default_rng(1)
    X = rng.normal(size=(30, 8))
    y = X[:, 0] * 3 + rng.normal(size=30)
    pred, trees = boosting.boost(X, y, np.ones((1, 30)), [40], [0.2], [4], [2], keep_trees=True)
    assert np.allclose(trees[0].predict(X), pred[0])
    Xp = np.full((1, 40, 8), np.inf)
    Xp[0, :30] = X
    yp = np.zeros((1, 40))
    yp[0, :30] = y
    wp = np.zeros((1, 40))
    wp[0, :30] = 1
    padded = boosting.boost(Xp, yp, wp, [40], [0.2], [4], [2])
    assert np.allclose(padded[0, :30], pred[0])


def test_batched_fits_equal_single_fits():
    rng = np.random.default_rng(2)
    X = rng.normal(size=(25, 8))
    y = X[:, 1] - X[:, 2] + rng.normal(size=25)
    train = np.ones((3, 25))
    train[1, 20:] = 0
    params = ([30, 60, 45], [0.1, 0.05, 0.2], [3, 5, 4], [1, 3, 2])
    batched = boosting.boost(X, y, train, *params)
    for f in range(3):
        single = boosting.boost(X, y, train[f:f + 1], *[[p[f]] for p in params])
        assert np.allclose(batched[f], single[0])


def test_the_first_of_equal_splits_is_taken():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(40, 1))
    X = np.column_stack([x, -x, x ** 3])  # all three part the rows alike
    y = 1e3 * rng.normal(size=40)
    trees = boosting.boost(X, y, np.ones((1, 40)), [60], [0.1], [6], [1], keep_trees=True)[1][0]
    assert set(trees.feature) == {-1, 0}


def test_trials_are_in_range_and_move_to_the_good_ones():
    rng = np.random.default_rng(5)
    places = rng.random((300, 4))
    found = training.parameters(np.concatenate([places, np.zeros((1, 4)), np.full((1, 4), 1 - 1e-9)]))
    assert (found.min(axis=0) == training.LOWEST).all() and np.allclose(found.max(axis=0), training.HIGHEST)
    assert (found[:, [0, 2, 3]] % 1 == 0).all()
    errors = np.abs(places[:20] - 0.7).sum(axis=1)
    more = training.suggest(places[:20], errors, 5, rng)
    assert more.shape == (5, 4) and np.abs(more - 0.7).sum(axis=1).mean() < errors.mean()


def test_additive_expression_matches_numpy(spark):
    from pyspark.sql import functions as F
    dates = _months(30)
    d = _days(dates)
    y = 20 + np.arange(30) + 5 * np.cos(2 * np.pi * d / additive.YEAR_DAYS)
    m = additive.fit(d, y, additive.n_changepoints(30))
    df = spark.createDataFrame([(x,) for x in dates], "OrderDate date").select(
        "OrderDate", F.lit(m["start_day"]).alias("start_day"),
        F.lit(m["span_days"]).alias("span_days"), F.lit(m["y_scale"]).alias("y_scale"),
        F.array(*[F.lit(v) for v in m["changepoints"]]).cast("array<double>").alias("changepoints"),
        F.array(*[F.lit(v) for v in m["coef"]]).alias("coef"))
    got = [r[0] for r in df.select(training.additive_prediction()).collect()]
    assert np.allclose(got, additive.predict(m, d), atol=1e-6)


def test_each_training_adds_a_version_and_models_load(spark, small_root, tmp_path):
    from pyspark.sql import functions as F
    from ordercast.plans import training_jobs as tj
    from ordercast.sources.registry import ModelRegistry
    store = str(tmp_path / "store")
    first = tj.train_forecasters_brand(spark, small_root, store)
    tj.train_forecasters_brand(spark, small_root, store)
    rows = ModelRegistry(spark, f"{store}/registry").read()
    per_key = rows.groupBy("series", "dataset", "model_type").agg(
        F.sort_array(F.collect_list("version")).alias("versions"))
    assert all(r.versions == [1, 2] for r in per_key.collect())
    assert rows.select("series", "dataset").distinct().count() == first.where("status = 'ok'").count()
    assert spark.read.parquet(f"{store}/metrics").select("run_id").distinct().count() == 2
    entry = rows.where("version = 2 and dataset = 'cleaned'").first()
    model = tj.load_model(spark, store, "brand", entry.model_name, 2).collect()
    assert [m.brand for m in model] == [entry.series] and model[0].coef


def test_training_jobs_on_smallest_tables(spark, small_root):
    from pyspark.sql import functions as F
    from ordercast.plans import training_jobs as tj
    tuned = tj.tune_boosted_trees(spark, small_root)
    per = tuned.groupBy("dataset", "SkuName").agg(F.count("*").alias("n"),
                                                   F.sum(F.col("chosen").cast("int")).alias("c"))
    assert per.filter("n != 20 OR c != 1").count() == 0
    res = tj.train_forecasters(spark, small_root)
    metrics = tj.run_metrics_log(spark, small_root)
    assert metrics.count() == 2 * res.count() == metrics.select("dataset", "SkuName", "metric").distinct().count()
    bad = res.filter("status = 'ok' AND NOT (mae >= 0 AND mae <= rmse + 1e-9)")
    assert bad.count() == 0
    assert res.filter("status = 'skipped' AND mae IS NOT NULL").count() == 0
    for job in (tj.backtest_additive, tj.backtest_boosted_trees, tj.backtest_ensemble):
        bt = job(spark, small_root)
        assert bt.filter("n_folds < 1 OR n_folds > 3 OR mae > rmse + 1e-9").count() == 0
    scored = tj.score_models(spark, small_root)
    gap = scored.filter(F.abs(F.col("yhat") - (0.7 * F.col("trees") + 0.3 * F.col("additive")))
                        > 1e-6)
    assert gap.count() == 0
    fc = tj.forecast_ensemble(spark, small_root)
    assert fc.groupBy("SkuName").count().filter("count != 3").count() == 0
    rec = tj.recursive_forecast(spark, small_root)
    assert rec.filter(F.col("yhat").isNull()).count() == 0


def test_series_of_different_length_grow_together_as_alone():
    rng = np.random.default_rng(3)
    series = [(rng.normal(size=(n, 8)).round(1), rng.normal(size=n)) for n in (9, 41, 30)]
    x, y, train = np.zeros((3, 41, 8)), np.zeros((3, 41)), np.zeros((3, 41))
    for i, (a, b) in enumerate(series):
        x[i, :len(b)], y[i, :len(b)], train[i, :len(b) - 4] = a, b, 1
    params = np.array([[20, 0.3, 3, 1], [0, 0.1, 4, 2], [35, 0.05, 10, 3]])
    pred, trees = boosting.boost(x, y, train, *params.T, keep_trees=True, lengths=[9, 41, 30])
    for i, (a, b) in enumerate(series):
        alone = boosting.boost(a, b, train[i:i + 1, :len(b)], *params[i][:, None], keep_trees=True)
        assert np.array_equal(pred[i, :len(b)], alone[0][0]) and np.array_equal(trees[i].value, alone[1][0].value)
        assert np.allclose(trees[i].predict(a), pred[i, :len(b)])
