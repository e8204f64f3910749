"""Connected components, first inside a task, then over all tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercast.session import materialize


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Unite the groups of ``a[i]`` and ``b[i]``; a group's label is its smallest position."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low != high
        if not apart.any():
            return labels
        np.minimum.at(labels, high[apart], low[apart])
        while (jumped := labels[labels]).tobytes() != labels.tobytes():
            labels = jumped
        a, b = a[apart], b[apart]


def connect(edges: DataFrame) -> DataFrame:
    """Label every node of the links (a, b) with the smallest node it can reach.

    Returns (node, root) for the nodes that have a smaller one in reach.  Alternating
    star steps (Kiveris et al. 2014) point each node at ever smaller neighbours; both
    need only minima per node, so a node with very many links is aggregated in parts.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct())
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.withColumnRenamed("m", "b")).where("a <> b").distinct())
        edges = materialize(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now
