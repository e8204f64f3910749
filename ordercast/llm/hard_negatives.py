"""Hard negatives: other labels' vectors that score nearly as high as an anchor's positives.

Every positive accepts negatives in a window of scores that ends at its own score.  The
windows overlap, so they are not searched one by one: the positives' scores cut the range
into disjoint slots, every task keeps the first few vectors of each slot, and the first few
at or below a positive's score are found by reading its slot and those below it in order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordercast.llm.common import ready
from ordercast.session import materialize

#: Bytes of anchor vectors that one pass over the table holds in every task.
ANCHOR_BYTES = 32 << 20
#: Scores that a task holds at a time.
CELLS = 1 << 20
#: What a pass returns: an anchor's place in its block, the slot, and the vector found there.
FOUND = "anchor int, slot int, score long, id long"


def whole_numbers(vectors, scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down; so large ones that no sum leaves 64 bits."""
    found = np.floor(np.stack([np.asarray(v, np.float64) for v in vectors]) * scale)
    bound = math.isqrt(2 ** 62 // max(1, found.shape[1]))
    return np.clip(found, -bound, bound)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of ``a`` and ``b``, which hold whole numbers."""
    if not a.shape[1]:
        return np.zeros((len(a), len(b)), np.int64)
    if np.abs(a).max() * np.abs(b).max() * a.shape[1] < 2 ** 53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


class BestPerSlot:
    """The first ``keep`` vectors, by score and then id, of every slot of every anchor."""

    def __init__(self, anchors: int, slots: int, keep: int):
        self.slots, self.keep = slots + 1, keep
        self.least = np.full(anchors * self.slots, np.iinfo(np.int64).min)
        self.cell, self.score, self.id = (np.empty(0, np.int64) for _ in range(3))

    def add(self, anchor: np.ndarray, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        cell = anchor * self.slots + slot
        good = score >= self.least[cell]
        if not good.any():
            return
        cell = np.concatenate([self.cell, cell[good]])
        score = np.concatenate([self.score, score[good]])
        ids = np.concatenate([self.id, ids[good]])
        order = np.lexsort((ids, -score, cell))
        cell, score, ids = cell[order], score[order], ids[order]
        rank = np.arange(len(cell)) - np.searchsorted(cell, cell)
        full = rank == self.keep - 1
        self.least[cell[full]] = score[full]
        self.cell, self.score, self.id = (x[rank < self.keep] for x in (cell, score, ids))

    def frame(self) -> pd.DataFrame:
        return pd.DataFrame({"anchor": (self.cell // self.slots).astype(np.int32),
                             "slot": (self.cell % self.slots).astype(np.int32),
                             "score": self.score, "id": self.id})


def search(table: DataFrame, block: pd.DataFrame, scale: int, keep: int, same_label: bool) -> DataFrame:
    """Score all rows of ``table`` against a block of anchors; the first ``keep`` of each slot.

    ``block`` has the anchors' ``id``, ``label`` and ``vector``, their slots' upper ``limits``
    (best first, equally many for all) and the ``least`` score of use.
    """
    shared = table.sparkSession.sparkContext.broadcast(
        [(own.index.to_numpy(), own["id"].to_numpy(), own["label"].to_numpy(), whole_numbers(own["vector"], scale),
          np.stack(own["limits"].to_numpy()), own["least"].to_numpy(np.int64))
         for _, own in block.groupby(block["vector"].map(len))])
    count, slots = len(block), len(block["limits"].iloc[0])

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = BestPerSlot(count, slots, keep)
        for frame in frames:
            sizes = frame["vector"].map(len).to_numpy()
            for places, anchor_ids, anchor_labels, anchors, limits, least in shared.value:
                rows = frame[sizes == anchors.shape[1]]
                step = max(1, CELLS // len(places))
                for at in range(0, len(rows), step):
                    part = rows.iloc[at:at + step]
                    ids, labels = part["id"].to_numpy(), part["label"].to_numpy()
                    scores = inner_products(whole_numbers(part["vector"], scale), anchors)
                    fits = (labels[:, None] == anchor_labels) == same_label
                    fits &= (ids[:, None] != anchor_ids) & (scores >= least) & (scores <= limits[:, 0])
                    row, anchor = fits.nonzero()
                    score = scores[row, anchor]
                    slot = (limits[anchor] >= score[:, None]).sum(axis=1)
                    best.add(places[anchor], slot, score, ids[row])
        yield best.frame()

    return first(table.mapInPandas(scan, FOUND), ["anchor", "slot"], keep)


def first(found: DataFrame, keys: list[str], keep: int) -> DataFrame:
    """The first ``keep`` rows of every key by score and then id, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine_block(table: DataFrame, block: pd.DataFrame, scale: int, positives: int, negatives: int,
               percent: int) -> DataFrame:
    """The hard negatives of a block of anchors (``id``, ``label``, ``vector``)."""
    ends = np.iinfo(np.int64)
    everything = block.assign(limits=[np.array([ends.max])] * len(block), least=ends.min)
    # A window below zero would end under its start: such positives have no negatives.
    good = materialize(search(table, everything, scale, positives, True).where("score >= 0").select(
        "anchor", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.ceil(F.col("score").cast("decimal(20,0)") * percent / 100).cast("long").alias("least")))
    limits, least = np.full((len(block), positives), -1, np.int64), np.full(len(block), ends.max)
    known = good.select("anchor", "place", "positive_score", "least").toPandas()
    limits[known["anchor"], known["place"] - 1] = known["positive_score"]
    np.minimum.at(least, known["anchor"].to_numpy(), known["least"].to_numpy())
    near = search(table, block.assign(limits=list(limits), least=least), scale, negatives, False)
    # Slots descend with the scores, so those from a positive's own on are the end of the list.
    lists = near.groupBy("anchor").agg(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("below"), "id", "slot"))).alias("near"))
    names = table.sparkSession.createDataFrame(
        pd.DataFrame({"anchor": np.arange(len(block), dtype=np.int32), "anchor_id": block["id"]}))
    own = F.slice(F.filter("near", lambda x: x["slot"] >= F.col("place")), 1, negatives)
    return (good.join(lists, "anchor").join(F.broadcast(names), "anchor")
            .select("*", F.posexplode(own).alias("at", "one")).where(-F.col("one.below") >= F.col("least"))
            .select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("one.id").alias("negative_id"),
                    "positive_score", (-F.col("one.below")).alias("negative_score")))


def mine_hard_negatives(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, is_anchor: Column,
                        positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """For every anchor and each of its first positives, the first fitting negatives.

    Components become whole numbers, ``scale`` times as large, and scores are their exact
    inner products.  Higher scores come first, ties by smaller id.  Positives are other rows
    of the anchor's label; negatives have another label and ``percent`` to 100 percent of the
    positive's score.  Rows without an id, label or vector, or with a null or non-finite
    component, take no part; vectors score only with those of their length.  An anchor id
    that repeats counts once, by its smallest label and vector; other repeated rows are each
    a candidate.  Components above about 2**31 divided by the root of the length count as that.

    The anchors go through in blocks of ``ANCHOR_BYTES``, each compared with the whole table.
    """
    vector = F.col(vector_col).cast("array<double>")
    table = ready(vectors).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), vector.alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).where(
        "id is not null and label is not null and vector is not null").where(
        ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    anchors = materialize(table.where("is_anchor").groupBy("id").agg(
        F.min(F.struct("label", "vector")).alias("own")).select("id", "own.*"))
    size = anchors.agg(F.sum(F.size("vector") * 8 + 64)).first()[0] or 0
    blocks = max(1, math.ceil(size / ANCHOR_BYTES))
    rows, mined = table.drop("is_anchor"), None
    for i in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == i).toPandas()
        if len(block):
            found = materialize(mine_block(rows, block, scale, positives, negatives, percent))
            mined = found if mined is None else mined.unionByName(found)
    if mined is None:
        mined = table.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, "
                                                   "negative_id long, positive_score long, negative_score long")
    return mined
