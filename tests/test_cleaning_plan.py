"""Plans over order lines: cells are typed once, and no task sorts a whole input file."""

from __future__ import annotations

import re

from ordercast.functions.text import PLAIN_NUMBER
from ordercast.operators import cleaning
from ordercast.sources.tables import RAW_ORDER_LINES


def test_filters_do_not_repeat_the_parsing(spark):
    raw = spark.createDataFrame([("P1", "2024-01-05", " Tea ", "S", "3", "a.xlsx", None)], RAW_ORDER_LINES)
    for lines in (cleaning.model_ready_lines(raw), cleaning.quarantine_order_lines(raw).where("reason = 'blank'")):
        plan = lines._jdf.queryExecution().optimizedPlan().toString()
        scans = plan.count("LogicalRDD") + plan.count("LocalRelation")
        assert plan.count(PLAIN_NUMBER) == max(scans, 1)
    assert [tuple(r)[2] for r in cleaning.model_ready_lines(raw).collect()] == ["Tea"]
