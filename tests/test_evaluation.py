"""Outliers, folds, simple forecasts, scans, freshness and registry jobs."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_rows
from ordercast.operators import features, forecast, outliers
from ordercast.plans import evaluation, freshness, ledger, registry_jobs, scans, training_jobs
from ordercast.plans import evaluation_sql as sql

CASES = [
    ("outlier_fences", evaluation.outlier_fences, sql.OUTLIER_FENCES_SQL),
    ("outlier_split", evaluation.outlier_split, sql.OUTLIER_SPLIT_SQL),
    ("series_folds", evaluation.series_folds, sql.SERIES_FOLDS_SQL),
    ("naive_backtest", evaluation.naive_backtest, sql.NAIVE_BACKTEST_SQL),
    ("blend_forecasts", evaluation.blend_forecasts, sql.BLEND_FORECASTS_SQL),
    ("future_month_ends", evaluation.future_month_ends, sql.FUTURE_MONTH_ENDS_SQL),
    ("series_tail", evaluation.series_tail, sql.SERIES_TAIL_SQL),
    ("recursive_rolling_forecast", evaluation.recursive_rolling_forecast,
     sql.RECURSIVE_ROLLING_FORECAST_SQL),
    ("clean_scan_events", scans.clean_scan_events, sql.CLEAN_SCAN_EVENTS_SQL),
    ("scan_daily_demand", scans.scan_daily_demand, sql.SCAN_DAILY_DEMAND_SQL),
    ("scan_store_daily_demand", scans.scan_store_daily_demand, sql.SCAN_STORE_DAILY_DEMAND_SQL),
    ("ordered_vs_sold", scans.ordered_vs_sold, sql.ORDERED_VS_SOLD_SQL),
    ("training_stage_counts", training_jobs.training_stage_counts, sql.TRAINING_STAGE_COUNTS_SQL),
    ("late_line_report", freshness.late_line_report, sql.LATE_LINE_REPORT_SQL),
    ("late_demand_estimate", freshness.late_demand_estimate, sql.LATE_DEMAND_ESTIMATE_SQL),
    ("coming_holidays", ledger.coming_holidays, sql.COMING_HOLIDAYS_SQL),
    ("latest_registry_versions", registry_jobs.latest_registry_versions,
     sql.LATEST_REGISTRY_VERSIONS_SQL),
    ("register_models", registry_jobs.register_models, sql.REGISTER_MODELS_SQL),
]


@pytest.mark.parametrize("name,job,ref", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, small_root, name, job, ref):
    assert_same_rows(job(spark, small_root), ref, small_root)


@pytest.mark.parametrize("name,job,ref", CASES[8:], ids=[c[0] for c in CASES[8:]])
def test_matches_reference_sql_on_odd_rows(spark, odd_root, name, job, ref):
    assert_same_rows(job(spark, odd_root), ref, odd_root)


def _series(spark, values, key="A"):
    start = dt.date(2024, 1, 31)
    rows = []
    for i, v in enumerate(values):
        month = start.month + i
        d = dt.date(start.year + (month - 1) // 12, (month - 1) % 12 + 1, 1)
        rows.append((key, d, None if v is None else float(v)))
    return spark.createDataFrame(rows, "SkuName string, OrderDate date, NoOfPItems double")


def test_fences_and_split(spark):
    df = _series(spark, [10, 12, 11, 13, 100]).unionByName(_series(spark, [5, 5, 5, 5, 9], "B")) \
        .unionByName(_series(spark, [1, 2], "C"))
    fences = {r.SkuName: (r.lower, r.upper)
              for r in outliers.iqr_fences(df, ["SkuName"], "NoOfPItems").collect()}
    assert fences["A"] == (8.0, 16.0)
    split = outliers.split_outliers(df, ["SkuName"], "NoOfPItems")
    out = {(r.SkuName, r.NoOfPItems) for r in split.filter("dataset = 'outliers'").collect()}
    assert out == {("A", 100.0), ("B", 9.0), ("C", 1.0), ("C", 2.0)}


def test_blend_weights_follow_names(spark):
    df = spark.createDataFrame([(10.0, 20.0), (None, 20.0), (10.0, None), (None, None)],
                               "trees double, additive double")
    got = [r.yhat for r in forecast.blend(df, {"additive": 0.3, "trees": 0.7}).collect()]
    assert got[0] == pytest.approx(13.0) and got[1:] == [20.0, 10.0, None]


def test_recursive_rolling_example(spark):
    got = forecast.recursive_rolling(_series(spark, [3, 6, 9]), ["SkuName"], "OrderDate",
                                     "NoOfPItems").orderBy("step").collect()
    assert [round(r.yhat, 6) for r in got] == [6.0, 7.0, 7.333333]


def _rank_window(values, q, n):
    """Values whose ascending rank lies within 1% of n (at least one) of rank q*n."""
    s = sorted(values)
    tol = max(1, math.ceil(0.01 * n))
    target = q * n
    return {s[r] for r in range(len(s)) if abs(r - target) <= tol + 1}


def test_approx_quantiles_within_rank_error(spark, mid_root):
    got = scans.approx_scan_quantiles(spark, mid_root).collect()
    _, raw = duck_rows("""SELECT item_id, list(units) FROM (
        SELECT * FROM scan_events WHERE ts IS NOT NULL AND item_id IS NOT NULL
          AND units IS NOT NULL AND NOT isnan(units)
        QUALIFY row_number() OVER (PARTITION BY scan_id) = 1) GROUP BY 1""", mid_root)
    values = dict(raw)
    for r in got:
        v = values[r.item_id]
        assert r.n_scans == len(v)
        assert r.p50 in _rank_window(v, 0.5, len(v))
        assert r.p90 in _rank_window(v, 0.9, len(v))


def test_approx_distinct_products_within_five_percent(spark, mid_root):
    from ordercast.plans.monthly_sql import TYPED_LINES_CTE
    got = {r.month_end: (r.n_lines, r.n_products)
           for r in scans.approx_distinct_products(spark, mid_root).collect()}
    _, exact = duck_rows("WITH" + TYPED_LINES_CTE + """
        SELECT last_day(OrderDate), count(*), count(DISTINCT SkuName) FROM typed
        WHERE OrderDate IS NOT NULL AND SkuName IS NOT NULL GROUP BY 1""", mid_root)
    assert len(got) == len(exact)
    for month, n, d in exact:
        assert got[month][0] == n
        assert abs(got[month][1] - d) <= math.ceil(0.05 * d)


def test_approx_fences_are_series_values(spark, small_root):
    from ordercast.plans import monthly
    daily = {}
    for r in monthly.daily_demand(spark, small_root).collect():
        daily.setdefault(r.SkuName, []).append(r.NoOfPItems)
    for r in scans.approx_outlier_fences(spark, small_root).collect():
        v = daily[r.SkuName]
        assert r.n_days == len(v)
        assert r.q1 in _rank_window(v, 0.25, len(v)) and r.q3 in _rank_window(v, 0.75, len(v))
        assert r.lower == pytest.approx(r.q1 - 1.5 * (r.q3 - r.q1))


def test_register_models_appends_after_highest_version(spark, small_root, tmp_path):
    new = registry_jobs.register_models(spark, small_root, str(tmp_path))
    table = spark.read.parquet(str(tmp_path / "registry"))
    base = spark.read.parquet(f"{small_root}/model_registry.parquet")
    assert table.count() == base.count() + new.count()
    assert table.agg(F.count_distinct("registry_id")).first()[0] == table.count()


def test_holiday_flags_reach_beyond_the_table(spark):
    """Made-up holidays: a fixed one, one on 29 February, one that follows the moon, and a single date."""
    rows = [("PK", "fixed", d) for d in ("2025-05-01", "2026-05-01")] + [("PK", "leap", "2020-02-29"), ("PK", "leap", "2024-02-29")]
    rows += [("PK", "moon", "2025-01-27"), ("PK", "moon", "2026-01-16"), ("PK", "once", "2026-07-07"), ("US", "fixed", "2026-06-01")]
    holidays = spark.createDataFrame(rows, "country string, name string, date string")
    days = ["2026-07-07", "2027-05-01", "2027-01-05", "2027-12-26", "2028-02-29", "2027-02-28", "2027-07-07", "2027-06-01"]
    frame = spark.createDataFrame([(d,) for d in days], "day string")
    got = {r.day: r.IsHoliday for r in features.add_holiday_flag(frame, "day", holidays).collect()}
    assert [got[d] for d in days] == [1, 1, 1, 1, 1, 0, 0, 0]
