"""Tables that jobs keep: merging of deliveries, files per delivery, and training from what is stored."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordercast.operators import boosting, features, training
from ordercast.plans import ledger

ROWS = "k int, v string, batch_file string, loaded_at timestamp_ntz"


def test_a_busy_day_is_written_by_several_tasks(spark, tmp_path):
    day = dt.date(2024, 5, 1)
    lines = spark.range(40_000).select(
        F.when(F.col("id") < 5, F.date_add(F.lit(day), 1)).otherwise(F.lit(day)).alias("order_date"),
        F.col("id").cast("string").alias("order_number"), (F.col("id") % 97).cast("string").alias("product_id"),
        F.lit("s").alias("supplier"), F.lit(1.0).alias("quantity"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        written = ledger.write_ledger_csv(lines, str(tmp_path / "l"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    names = sorted(n for n in os.listdir(tmp_path / "l") if n.startswith("part"))
    assert len(names) > 4 and written.count() == 40_000
    assert spark.read.csv(str(tmp_path / "l" / names[0]), header=True).first()["order_date"] == "2024-05-02"


def test_unknown_targets_take_the_last_value_then_the_mean(spark):
    rows = [("a", 1, None), ("a", 2, 4.0), ("a", 3, None), ("a", 4, 10.0), ("b", 1, None)]
    frame = spark.createDataFrame(rows, "key string, time int, target double")
    got = features.impute_target(frame, ["key"], "time", "target").orderBy("key", "time").collect()
    assert [r.target for r in got] == [6.0, 4.0, 4.0, 10.0, None]


def test_stored_trees_score_rows_as_their_kernel_does(spark):
    draw = np.random.default_rng(3)
    x = draw.integers(0, 9, size=(60, 8)).astype(float)
    y = x[:, 0] * 3 + x[:, 5] ** 2 + draw.normal(size=60)
    trees = boosting.boost(x, y, np.ones((1, 60)), [30], [0.3], [10], [1], keep_trees=True)[1][0]
    fit = [("a", trees.base, trees.learning_rate, *(v.tolist() for v in (
        trees.tree, trees.feature, trees.threshold, trees.left, trees.right, trees.value)))]
    kinds = dict(training.FIT_FIELDS)
    fits = spark.createDataFrame(fit, "series string, " + ", ".join(f"{n} {kinds[n]}" for n in training.TREE_FIELDS))
    rows = spark.createDataFrame([("a", i, *r) for i, r in enumerate(x.tolist())] + [("b", 60, *x[0].tolist())],
                                 "series string, i int, " + ", ".join(f"{c} double" for c in training.TREE_FEATURES))
    got = [r.trees for r in training.score_rows(rows, fits, ["series"]).orderBy("i").collect()]
    assert got[60] is None and np.allclose(got[:60], trees.predict(x))
