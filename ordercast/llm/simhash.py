"""Near duplicates by SimHash and a Gray-order hierarchical index.

Fingerprints that differ in few bits agree on at least one of several bit ranges.
Those ranges are the index's top masks: all fingerprints with the same bits under one
mask form a group.  Inside a group, fingerprints are sorted by Gray rank, where
neighbours differ little, and runs of them become nodes that hold the bits all their
members share.  A search adds up the differences from node to node and leaves a whole
run as soon as the sum is too large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.llm.common import read, ready, slices, utf8
from ordercast.llm.components import connect, join_labels
from ordercast.session import materialize

#: Children of an index node, fingerprints searched against each other in one task, and
#: search states held at a time.
FAN_OUT, GROUP, STATES = 8, 20_000, 1 << 20


def simhash(text: bytes, words: int) -> int:
    """Majority of each bit over the hashes of all word shingles; 0 without words."""
    found = text.lower().split()
    if not found:
        return 0
    size = min(words, len(found))
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    ends = ends[size - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, ends)),
                         ">u8", len(ends))
    ones = sum(np.unpackbits(hashes[i:i + 8192].view(np.uint8).reshape(-1, 8), axis=1)
               .sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), 8192))
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Position of each bit pattern in the Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        prints = prints ^ (prints >> np.uint64(shift))
    return prints


def build_index(prints: np.ndarray, group: np.ndarray) -> tuple[list, np.ndarray]:
    """Levels of nodes over sorted fingerprints, top first, and each fingerprint's top node.

    A level has, per node: the bits shared by its members and not by its parent's, their
    values, and the range of its children.  The last level is the fingerprints.
    """
    all_ones = ~np.uint64(0)
    low = high = prints
    levels = [(np.full(len(prints), all_ones), low, None, None)]
    own = group
    while True:
        starts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        if len(starts) == len(own):
            break
        sizes = np.diff(np.append(starts, len(own)))
        place = np.arange(len(own)) - np.repeat(starts, sizes)
        first = np.flatnonzero(place % FAN_OUT == 0)
        low, high, own = np.bitwise_and.reduceat(low, first), np.bitwise_or.reduceat(high, first), own[first]
        last = np.append(first[1:], len(place))
        shared = ~(low ^ high)
        mask, value, a, b = levels[-1]
        parent = np.repeat(np.arange(len(first)), last - first)
        levels[-1] = (mask & ~shared[parent], value, a, b)
        levels.append((shared, low, first, last))
    return levels[::-1], np.searchsorted(own, group)


def search(prints: np.ndarray, group: np.ndarray, distance: int) -> Iterator[tuple]:
    """Positions of linked fingerprints within groups; both must be sorted by group."""
    levels, top = build_index(prints, group)
    sizes = np.bincount(top)[top]
    for chunk in np.split(np.arange(len(prints)), np.flatnonzero(np.diff(np.cumsum(sizes) // STATES)) + 1):
        query, node, apart = chunk, top[chunk], np.zeros(len(chunk), np.uint8)
        for mask, value, first, last in levels:
            apart = apart + np.bitwise_count((prints[query] ^ value[node]) & mask[node])
            near = apart <= distance
            query, node, apart = query[near], node[near], apart[near]
            if first is not None:
                n = last[node] - first[node]
                step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                query, apart, node = np.repeat(query, n), np.repeat(apart, n), np.repeat(first[node], n) + step
        yield query[query < node], node[query < node]


def link_groups(frames: Iterator[pd.DataFrame], distance: int) -> Iterator[pd.DataFrame]:
    """Link a partition's fingerprints: each to the first of its local component."""
    rows = pd.concat(list(frames) or [pd.DataFrame({"cell": [], "print": [], "id": []})])
    if len(rows) < 2:
        return
    prints = rows["print"].to_numpy(np.int64).view(np.uint64)
    group = np.unique(rows["cell"].to_numpy(), return_inverse=True)[1]
    order = np.lexsort((gray_rank(prints), group))
    prints, group, ids = prints[order], group[order], rows["id"].to_numpy()[order]
    labels = np.arange(len(prints))
    for a, b in search(prints, group, distance):
        labels = join_labels(labels, a, b)
    linked = labels != np.arange(len(labels))
    yield pd.DataFrame({"a": ids[linked], "b": ids[labels[linked]]})


def link_prints(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all ids whose fingerprints differ in ``distance`` bits or fewer.

    ``prints`` has distinct fingerprints, one id each.  Groups beyond ``GROUP`` members are
    dealt into parts, and every pair of parts meets in one cell, so no task holds a large
    group and no pair is left out.
    """
    edges = [round(i * 64 / (distance + 1)) for i in range(distance + 2)]
    keys = F.array(*[F.xxhash64(F.lit(i), F.shiftrightunsigned("print", a).bitwiseAND((1 << b - a) - 1))
                     for i, (a, b) in enumerate(zip(edges, edges[1:]))])
    rows = prints.select("id", "print", F.explode(keys).alias("top"))
    large = (rows.groupBy("top").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("parts"))
             .where("parts > 1"))
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("print"), parts).cast("int")
    meets = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.when(
        parts == 1, F.col("top")).otherwise(F.xxhash64("top", F.least(own, other), F.greatest(own, other))))
    cells = (rows.join(large, "top", "left").select("id", "print", F.explode(meets).alias("cell"))
             .repartition("cell"))
    return cells.mapInPandas(lambda frames: link_groups(frames, distance), "a long, b long")


def group_near_duplicates(docs: DataFrame, id_col: str, text_col: str, words: int, distance: int
                          ) -> DataFrame:
    """Fingerprint every text and group those connected by small bit distances.

    Returns the id, ``fingerprint`` in 16 hex digits and ``component_id``, the smallest id
    reachable through links.  Null and empty texts have fingerprint 0, linked like any
    other; equal texts are one entry of the index.  Ids are whole numbers; a repeated id
    gives a row each.  Other columns are ignored.
    """
    def fingerprint(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, "text"):
            prints = np.array([simhash(t, words) for t in frame["text"]], np.uint64)
            yield pd.DataFrame({"id": frame["id"], "print": prints.view(np.int64)})

    rows = materialize(ready(docs).select(F.col(id_col).cast("long").alias("id"), utf8(text_col).alias("text"))
                       .mapInPandas(fingerprint, "id long, print long"))
    first = materialize(rows.groupBy("print").agg(F.min("id").alias("id")))
    roots = connect(link_prints(first, distance))
    groups = first.join(roots, first["id"] == roots["node"], "left").select(
        "print", F.coalesce("root", "id").alias("component_id"))
    return rows.join(groups, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents by fingerprints of four-word shingles within four bits."""
    return group_near_duplicates(read(spark, root, "documents"), "doc_id", "text", 4, 4)


def keep_first_of_groups(docs: DataFrame, words: int, distance: int) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Documents without an id come last; among equal ids the text's hash decides.  Different
    texts stay apart even if they share an id or have none.
    """
    def fingerprint(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, "text"):
            prints = np.array([simhash(t, words) for t in frame["text"]], np.uint64)
            yield frame.drop(columns="text").assign(print=prints.view(np.int64))

    key = {"unnamed": F.col("doc_id").isNull(), "id": F.coalesce(F.col("doc_id").cast("long"), F.lit(0)),
           "content": F.xxhash64("text")}
    rows = ready(docs).select(*[c.alias(name) for name, c in key.items()], utf8("text").alias("text")).mapInPandas(
        fingerprint, "unnamed boolean, id long, content long, print long")
    # The number of equal rows rides along behind the key.
    first = materialize(rows.groupBy("print", *key).agg(F.count("*").alias("copies"))
                        .groupBy("print").agg(F.min(F.struct(*key, "copies")).alias("first")))
    roots = connect(link_prints(first.select(F.col("print").alias("id"), "print"), distance))
    kept = materialize(first.join(roots, F.col("print") == F.col("node"), "left")
                       .groupBy(F.coalesce("root", "print")).agg(F.min("first").alias("first")).select("first.*"))
    same = [kept[name] == c for name, c in zip(key, (docs["doc_id"].isNull(), F.coalesce(
        docs["doc_id"].cast("long"), F.lit(0)), F.xxhash64(docs["text"])), strict=True)]
    out = docs.join(kept, same, "left_semi")
    return out.dropDuplicates(["doc_id", "text"]) if kept.where("copies > 1").head(1) else out
