"""Hard negatives against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordercast.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, anchor int, score string"


def by_brute_force(rows, is_anchor, keep=5):
    whole = {i: [math.floor(256 * x) for x in v] for i, v, label in rows
             if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    labels = {i: label for i, _, label in rows}
    found = []
    for a in filter(is_anchor, whole):
        scored = sorted((-sum(x * y for x, y in zip(whole[a], v, strict=True)), i)
                        for i, v in whole.items() if i != a and len(v) == len(whole[a]))
        for p, positive in [x for x in scored if labels[x[1]] == labels[a]][:keep]:
            fits = [x for x in scored if labels[x[1]] != labels[a] and 80 * -p <= 100 * -x[0] <= 100 * -p]
            found += [(a, positive, k, i, -p, -s) for k, (s, i) in enumerate(fits[:keep], 1)]
    return sorted(found)


def mine(spark, rows, is_anchor, **options):
    frame = spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA).repartition(5)
    got = hard_negatives.mine_hard_negatives(frame, "vec_id", "embedding", "label", is_anchor, **options)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    return sorted(tuple(r) for r in got.collect())


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(4)
    found = [(i, (draw.normal(size=8) + (i % 3 == 0)).tolist(), int(draw.integers(4))) for i in range(400)]
    odd = [None, [], [float("nan")] * 8, [None] * 8, [0.0] * 8, [1.0, 2.0, 1.5], [1.0, 2.0, 1.4], [1e6] * 8, [1e6] * 8]
    found += [(400 + i, v, i % 2) for i, v in enumerate(odd)]
    return [*found, *[(500 + i, found[7][1], i % 2) for i in range(60)], (600, found[0][1], None), (None, found[0][1], 1)]


def test_equals_brute_force_with_odd_rows_and_ties(spark, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CELLS", 500)
    expected = by_brute_force(rows, lambda i: i % 10 == 0 or i > 400)
    assert len(expected) > 500
    assert mine(spark, rows, (F.col("vec_id") % 10 == 0) | (F.col("vec_id") > 400)) == expected


def test_blocks_of_anchors_give_the_same(spark, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BYTES", 2000)
    assert mine(spark, rows, F.col("vec_id") % 20 == 0) == by_brute_force(rows, lambda i: i % 20 == 0)


def test_no_rows_or_no_anchors_give_nothing(spark, rows):
    assert mine(spark, rows[:0], F.lit(True)) == mine(spark, rows[:50], F.lit(None).cast("boolean")) == []
