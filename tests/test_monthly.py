"""Order-line cleaning and the monthly feature job against reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from ordercast.operators import cleaning
from ordercast.plans import monthly
from ordercast.plans import monthly_sql as sql
from ordercast.sources.tables import RAW_ORDER_LINES, MissingColumnsError

CASES = [
    ("clean_order_lines", monthly.clean_order_lines, sql.CLEAN_ORDER_LINES_SQL),
    ("typed_order_lines", monthly.typed_order_lines, sql.TYPED_ORDER_LINES_SQL),
    ("dedup_order_lines", monthly.dedup_order_lines, sql.DEDUP_ORDER_LINES_SQL),
    ("monthly_demand", monthly.monthly_demand, sql.MONTHLY_DEMAND_SQL),
    ("weekly_demand", monthly.weekly_demand, sql.WEEKLY_DEMAND_SQL),
    ("quarterly_demand", monthly.quarterly_demand, sql.QUARTERLY_DEMAND_SQL),
    ("daily_demand", monthly.daily_demand, sql.DAILY_DEMAND_SQL),
    ("monthly_features", monthly.monthly_features, sql.MONTHLY_FEATURES_SQL),
    ("monthly_features_no_leak", monthly.monthly_features_no_leak,
     sql.MONTHLY_FEATURES_NO_LEAK_SQL),
    ("weekly_features", monthly.weekly_features, sql.WEEKLY_FEATURES_SQL),
    ("brand_monthly_features", monthly.brand_monthly_features, sql.BRAND_MONTHLY_FEATURES_SQL),
    ("quarantine_bad_lines", monthly.quarantine_bad_lines, sql.QUARANTINE_BAD_LINES_SQL),
    ("sku_name_stems", monthly.sku_name_stems, sql.SKU_NAME_STEMS_SQL),
    ("load_stage_counts", monthly.load_stage_counts, sql.LOAD_STAGE_COUNTS_SQL),
]


@pytest.mark.parametrize("name,job,ref", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, small_root, name, job, ref):
    assert_same_rows(job(spark, small_root), ref, small_root)


@pytest.mark.parametrize("name,job,ref", CASES[:4] + CASES[7:8] + CASES[10:11],
                         ids=[c[0] for c in CASES[:4] + CASES[7:8] + CASES[10:11]])
def test_matches_reference_sql_on_odd_rows(spark, odd_root, name, job, ref):
    assert_same_rows(job(spark, odd_root), ref, odd_root)


def _raw(spark, rows):
    loaded = dt.datetime(2024, 6, 1)
    full = [r + ("f1.xlsx", loaded) if len(r) == 5 else r for r in rows]
    return spark.createDataFrame(full, RAW_ORDER_LINES)


def test_scrub_tokens_and_padding(spark):
    raw = _raw(spark, [(" A ", " - ", "n/a", "Null", "　 5 "),
                       (None, None, None, None, None),
                       ("-", "-", "-", "-", "-")])
    got = cleaning.scrub_order_lines(raw).collect()
    assert len(got) == 2
    assert (got[0].PONumber, got[0].OrderDate, got[0].SkuName, got[0].SupplierName,
            got[0].NoOfPItems) == ("A", None, None, "Null", "5")
    assert all(getattr(got[1], c) is None for c in ("PONumber", "OrderDate", "NoOfPItems"))


def test_serial_dates_and_quantities(spark):
    raw = _raw(spark, [("P", "45292", "A", "S", "12"), ("P", "45292.9", "A", "S", "12.0"),
                       ("P", "2023-02-30", "A", "S", "2.5"), ("P", "05/01/2024", "A", "S", "-3"),
                       ("P", "2024-01-01", "A", "S", "12 pcs"), ("P", "2024-01-01", "A", "S", "1,200")])
    got = cleaning.type_order_lines(cleaning.scrub_order_lines(raw)).collect()
    assert [r.NoOfPItems for r in got] == [12.0, 12.0, 2.5, -3.0]
    assert [r.OrderDate for r in got] == [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1), None, None]


def test_worked_example_features(spark):
    rows = [("PO1", "2024-01-05", "A", "S1", "10"), ("PO1", "2024-01-05", "A", "S1", "10"),
            ("PO2", "2024-01-20", "A", "S2", "5"), ("PO3", "2024-02-10", "A", "S1", "abc"),
            ("PO4", "2024-03-02", "A", "S1", "30"), ("PO5", "2024-04-11", "A", None, "99"),
            ("PO6", "2024-04-30", "A", "S1", "6"), ("PO7", "2024-01-09", "B", "S1", "4"),
            ("PO8", "2024-02-09", "B", "S1", "8")]
    holidays = spark.createDataFrame([("PK", dt.date(2024, 3, 31), "made-up holiday")],
                                     "country string, date date, name string")
    feats = monthly.monthly_feature_table(_raw(spark, rows), holidays).orderBy("OrderDate").collect()
    assert [r.SkuName for r in feats] == ["A"] * 4
    assert [r.NoOfPItems for r in feats] == [15.0, 0.0, 30.0, 6.0]
    assert [r.Lag1 for r in feats] == [0.0, 15.0, 0.0, 30.0]
    assert [r.Lag2 for r in feats] == [0.0, 0.0, 15.0, 0.0]
    assert [r.RollingMean for r in feats] == [0.0, 0.0, 15.0, 12.0]
    assert feats[3].RollingStd == pytest.approx(15.874508, abs=1e-6)
    assert [r.IsHoliday for r in feats] == [0, 0, 1, 0]


def test_missing_columns_are_listed(spark):
    df = spark.createDataFrame([("x",)], "PONumber string")
    with pytest.raises(MissingColumnsError, match="OrderDate"):
        monthly.monthly_feature_table(df, df)


def test_resampling_conserves_totals(spark, small_root):
    from ordercast.sources.tables import po_lines
    lines = cleaning.model_ready_lines(po_lines(spark, small_root))
    a = lines.groupBy("SkuName").agg(F.sum("NoOfPItems").alias("t"))
    b = monthly.weekly_demand(spark, small_root).groupBy("SkuName").agg(F.sum("NoOfPItems").alias("t"))
    diff = a.join(b, "SkuName", "full").filter(F.abs(a.t - b.t) > 1e-6)
    assert diff.count() == 0
