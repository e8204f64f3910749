"""Near duplicates among embeddings by a pivot-permutation index.

A vector is described by its nearest pivots, in order.  Inverted lists hold, per pivot,
the vectors that have it among their first few; two vectors on a common list are
compared if enough of their nearest pivots are shared, and linked by their exact cosine.
Equal vectors are one entry.  Links are counted where they are found, so a dense group
gives counts and a spanning set of links, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.llm.common import read, ready
from ordercast.llm.components import connect, join_labels
from ordercast.session import materialize

#: Fewest and most pivots; between them, one for every 100 vectors.
FEWEST, MOST = 16, 2048
#: Nearest pivots that describe a vector, those whose lists it joins, and the least shared
#: (all, where there are fewer pivots).
NEAREST, LISTED, SHARED = 10, 4, 3
#: Members of a list that meet in one task, and rows of a comparison held at a time.
PART, ROWS = 4096, 512


def unit_rows(vectors) -> np.ndarray:
    """Vectors scaled to length 1; first by their largest component, so squares stay finite."""
    found = np.stack([np.asarray(v, np.float64) for v in vectors])
    found /= np.abs(found).max(axis=1, keepdims=True)
    return found / np.sqrt((found * found).sum(axis=1, keepdims=True))


def common_pivot_below(a: np.ndarray, b: np.ndarray, pivot: int) -> np.ndarray:
    """Whether the lists of a[i] and b[j] already have an earlier pivot in common."""
    found = np.zeros((len(a), len(b)), bool)
    for i in range(a.shape[1]):
        early = a[:, i] < pivot
        if early.any():
            for j in range(b.shape[1]):
                found[early] |= a[early, i, None] == b[None, :, j]
    return found


def compare_list(rows: pd.DataFrame, pivot: int, whole: bool, similar: float) -> pd.DataFrame:
    """Count the links inside one part of a list, or between two, and connect the linked."""
    vectors = unit_rows(rows["vector"])
    nearest = np.stack(rows["nearest"].to_numpy())
    part, copies = rows["part"].to_numpy(), rows["copies"].to_numpy(np.int64)
    known, codes = np.unique(nearest, return_inverse=True)
    member = np.zeros((len(rows), len(known)), np.float32)
    np.put_along_axis(member, codes.reshape(nearest.shape), 1, axis=1)
    links, labels = np.zeros(len(rows), np.int64), np.arange(len(rows))
    for at in range(0, len(rows), ROWS):
        own = slice(at, at + ROWS)
        linked = member[own] @ member.T >= min(SHARED, nearest.shape[1])
        linked &= vectors[own] @ vectors.T >= similar
        linked[np.arange(linked.shape[0]), np.arange(at, at + linked.shape[0])] = False
        if not whole:
            linked &= part[own, None] != part[None, :]
        i, j = linked.any(axis=1).nonzero()[0], linked.any(axis=0).nonzero()[0]
        if not len(i):
            continue
        first = linked[np.ix_(i, j)] & ~common_pivot_below(nearest[own][i, :LISTED], nearest[j, :LISTED], pivot)
        links[at + i] += first @ copies[j]
        # Each row's first partner and the rows' common partners connect as all pairs would.
        for turn in range(2):
            a, b = (at + i, j) if turn == 0 else (j, at + i)
            grid = linked[np.ix_(i, j)] if turn == 0 else linked[np.ix_(i, j)].T
            labels = join_labels(labels, a[grid.any(axis=1)], b[grid.argmax(axis=1)[grid.any(axis=1)]])
        apart = labels[at + i][:, None] != labels[j][None, :]
        x, y = (linked[np.ix_(i, j)] & apart).nonzero()
        labels = join_labels(labels, at + i[x], j[y])
    ids = rows["id"].to_numpy()
    keep = (links > 0) | (labels != np.arange(len(labels)))
    return pd.DataFrame({"a": ids[keep], "b": ids[labels[keep]], "links": links[keep]})


def link_vectors(vectors: DataFrame, id_col: str, vector_col: str, similar: float) -> DataFrame:
    """Link all vectors whose cosine is at least ``similar``.

    Returns the id, ``n_links``, ``component_id`` (the smallest id reachable, itself
    included) and ``kept``.  Vectors that are null, empty, zero, hold null or non-finite
    components link with nothing, others only with vectors of their length.  Ids are whole
    numbers; rows that repeat an id are vectors of their own.  Pivots are a sample of the
    vectors of each length, ``MOST`` at most; every vector is in the index.
    """
    spark = ready(vectors).sparkSession
    vector = F.col(vector_col).cast("array<double>")
    sound = (F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) \
        & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"),
                          F.coalesce(sound, F.lit(False)).alias("sound"))
    rows = rows.withColumns({"x": F.xxhash64("vector"), "y": F.xxhash64(F.lit(1), "vector")})
    entries = materialize(rows.where("sound").groupBy("x", "y").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")))
    # Pivots by vector length, and the number of the first: no list holds vectors of two lengths.
    drawn, total = {}, 0
    for size, n in entries.groupBy(F.size("vector")).count().collect():
        own = entries.where(F.size("vector") == size).orderBy(F.xxhash64("x"), "y").limit(
            min(MOST, max(FEWEST, n // 100))).select("vector").toPandas()
        drawn[size] = unit_rows(own["vector"]), total
        total += len(own)
    pivots = spark.sparkContext.broadcast(drawn)

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, own in frame.groupby(frame["vector"].map(len)):
                known, first = pivots.value[size]
                near = np.argsort(-(unit_rows(own["vector"]) @ known.T), axis=1, kind="stable")
                yield own.assign(nearest=list((near[:, :NEAREST] + first).astype(np.int32)))

    described = entries.select("id", "copies", "vector").mapInPandas(
        describe, "id long, copies long, vector array<double>, nearest array<int>")
    listed = materialize(described).withColumn("pivot", F.explode(F.slice("nearest", 1, LISTED)))
    sizes = listed.groupBy("pivot").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    cells = listed.join(F.broadcast(sizes), "pivot").withColumn("part", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    cells = cells.select("id", "copies", "vector", "nearest", "part", "pivot",
                         F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))

    def compare(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        return compare_list(frame, key[0], key[1] == key[2], similar)

    found = materialize(cells.groupBy("pivot", "low", "high").applyInPandas(compare, "a long, b long, links long"))
    counts = found.groupBy("a").agg(F.sum("links").alias("links"))
    entries = (entries.drop("vector").join(counts, F.col("id") == F.col("a"), "left")
               .join(connect(found), F.col("id") == F.col("node"), "left")
               .select("x", "y", F.lit(True).alias("sound"), F.coalesce("root", "id").alias("component"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    joined = rows.drop("vector").join(entries, ["x", "y", "sound"], "left")
    component = F.coalesce("component", "id")
    return joined.select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), (F.col("id") == component).alias("kept"))


def link_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Link all embeddings with a cosine of at least 0.95."""
    return link_vectors(read(spark, root, "embeddings"), "vec_id", "embedding", 0.95)
