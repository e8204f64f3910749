"""Cells and deliveries that are easy to lose: far dates, line breaks, late and resent scans."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordercast.functions.text import parse_order_timestamp
from ordercast.operators.splits import row_numbers
from ordercast.plans.ledger import LEDGER_SCHEMA, write_ledger_csv
from ordercast.sources.registry import ModelRegistry


def test_serial_days_outside_the_calendar_are_null(spark):
    cells = ["123456789", "2958465", "45292.5", "2024-02-30", "2024-01-05 10:00:00", None]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(parse_order_timestamp(F.col("c"))).collect()]
    assert got == [None, dt.datetime(9999, 12, 31), dt.datetime(2024, 1, 1), None,
                   dt.datetime(2024, 1, 5, 10), None]


def test_csv_ledger_keeps_line_breaks_and_quotes(spark, tmp_path):
    day = dt.date(2024, 1, 1)
    rows = [(day, "1", "a\nb", 'say "hi"', 1.0), (day, "2", "back\\slash", "x,y", 2.0)]
    back = write_ledger_csv(spark.createDataFrame(rows, LEDGER_SCHEMA), str(tmp_path / "ledger"))
    assert sorted(map(tuple, back.collect())) == rows


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_registering_many_models_loses_none(spark, tmp_path, coalesce):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        n = 1_000_000
        models = spark.range(n).select(F.concat(F.lit("s"), "id").alias("series"),
                                       F.lit("cleaned").alias("dataset"), F.lit("prophet").alias("model_type"))
        written = ModelRegistry(spark, str(tmp_path / "registry")).register(models, dt.datetime(2025, 1, 1))
        ids = written.agg(F.count("*"), F.count_distinct("registry_id"), F.max("registry_id")).first()
        assert tuple(ids) == (n, n, n)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_row_numbers_follow_the_order(spark):
    df = spark.range(5000).select(((F.col("id") * 7919) % 5000).alias("v"))
    wrong = row_numbers(df, ["v"], "n").where("n <> v + 1").count()
    assert wrong == 0
