"""Ledger, daily panel and sample preparation against reference SQL and worked examples."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from ordercast.operators import panel, splits
from ordercast.plans import ledger
from ordercast.plans import ledger_sql as sql

CASES = [
    ("daily_ledger", ledger.daily_ledger, sql.DAILY_LEDGER_SQL),
    ("daily_holiday_flags", ledger.daily_holiday_flags, sql.DAILY_HOLIDAY_FLAGS_SQL),
    ("daily_panel", ledger.daily_panel, sql.DAILY_PANEL_SQL),
    ("brand_daily_panel", ledger.brand_daily_panel, sql.BRAND_DAILY_PANEL_SQL),
    ("holdout_split", ledger.holdout_split, sql.HOLDOUT_SPLIT_SQL),
    ("category_codes", ledger.category_codes, sql.CATEGORY_CODES_SQL),
    ("target_scales", ledger.target_scales, sql.TARGET_SCALES_SQL),
    ("window_samples", ledger.window_samples, sql.WINDOW_SAMPLES_SQL),
    ("validation_windows", ledger.validation_windows, sql.VALIDATION_WINDOWS_SQL),
    ("quantile_loss_naive", ledger.quantile_loss_naive, sql.QUANTILE_LOSS_NAIVE_SQL),
    ("panel_stage_counts", ledger.panel_stage_counts, sql.PANEL_STAGE_COUNTS_SQL),
]


@pytest.mark.parametrize("name,job,ref", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, small_root, name, job, ref):
    assert_same_rows(job(spark, small_root), ref, small_root)


@pytest.mark.parametrize("name,job,ref", CASES[:3], ids=[c[0] for c in CASES[:3]])
def test_matches_reference_sql_on_odd_rows(spark, odd_root, name, job, ref):
    assert_same_rows(job(spark, odd_root), ref, odd_root)


def _scrubbed(spark, rows):
    return spark.createDataFrame(rows, "PONumber string, OrderDate string, SkuName string, "
                                       "SupplierName string, NoOfPItems string")


def test_one_filler_row_per_empty_day(spark):
    rows = [("P1", "2024-01-01", "A", "S1", "3"), ("P2", "2024-01-01", "B", "S2", None),
            ("P3", "2024-01-03", "A", "S1", "x")]
    got = panel.build_ledger(_scrubbed(spark, rows)).orderBy("order_date", "order_number").collect()
    assert len(got) == 4
    assert tuple(got[2]) == (dt.date(2024, 1, 2), "No Order", "No Product", "No Supplier", 0.0)
    assert got[1].quantity == 0.0 and got[3].quantity == 0.0


def test_panel_fills_supplier_and_clips(spark):
    led = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "o", "A", "S1", -2.0), (dt.date(2024, 1, 3), "o", "A", "S1", 5.0)],
        "order_date date, order_number string, product_id string, supplier string, quantity double")
    got = panel.daily_panel(led).orderBy("order_date").collect()
    assert [r.supplier for r in got] == ["S1", "S1", "S1"]
    assert [r.quantity for r in got] == [0.0, 0.0, 5.0]
    assert [r.time_idx for r in got] == [0, 1, 2]
    assert [r.dayofweek for r in got] == [0, 1, 2]


def test_44_day_series_gives_15_samples(spark):
    start = dt.date(2024, 1, 1)
    rows = [("A", start + dt.timedelta(days=i), float(i), "S1") for i in range(44)]
    pnl = spark.createDataFrame(rows, "product_id string, order_date date, quantity double, "
                                      "supplier string")
    split = splits.holdout_split(pnl, "product_id")
    assert split.filter("training").count() == 30
    samples = splits.window_samples(split, "product_id")
    assert samples.count() == 15
    lengths = samples.agg(F.min("history_length"), F.max("history_length")).first()
    assert tuple(lengths) == (15, 29)
    valid = splits.last_windows(split, "product_id").first()
    assert valid.horizon == [float(i) for i in range(30, 44)]
    assert valid.history == [float(i) for i in range(0, 30)]


def test_dictionary_codes_are_dense_and_sorted(spark):
    vals = spark.createDataFrame([(v,) for v in ["b", "a", None, "é", "c", "a"]], "v string")
    got = splits.dictionary_codes(vals.repartition(3), "v", "v").orderBy("code").collect()
    assert [(r.value, r.code) for r in got] == [("a", 1), ("b", 2), ("c", 3), ("é", 4)]


@pytest.mark.parametrize("n,expected", [
    (10, {0: (4, 5), 1: (6, 7), 2: (8, 9)}),
    (4, {1: (2, 2), 2: (3, 3)}),
    (3, {}),
])
def test_fold_positions(spark, n, expected):
    df = spark.createDataFrame([("A", i) for i in range(n)], "k string, t int")
    folds = splits.time_series_folds(df, ["k"], "t")
    tests = folds.filter("role = 'test'").groupBy("fold").agg(F.min("position"), F.max("position"))
    assert {r[0]: (r[1], r[2]) for r in tests.collect()} == expected
