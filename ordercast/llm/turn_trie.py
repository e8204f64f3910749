"""A trie of conversations: which beginnings they share, and what sharing them would save.

A beginning is known by a digest of its turns.  Tasks insert their conversations, in order
of id, into Z-fast tries (Belazzougui, Boldi and Vigna 2010): only branching and ending
nodes are stored, each in a hash table under the beginning whose depth is the "two-fattest"
on the node's edge.  A binary search over depths then finds the node where a conversation
leaves the trie with few look-ups, however long it is.  Full tries are written out with
their edges expanded to one row a turn, and the tries of all tasks are merged by digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordercast.llm.common import WORD_PATTERN, ready
from ordercast.session import materialize

#: Turns after which a task writes its trie out and starts another.
TRIE_TURNS = 200_000
#: The digest of the beginning without turns.
ROOT = bytes(16)
#: A trie's row: its node (at place ``at`` in depth-first order, ``size`` rows with all below
#: it), the conversations that begin with it, and those that end at it.
NODES = ("trie long, at int, size int, parent int, depth long, key binary, conv long, n_convs long, "
         "words long, ends array<long>")


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the highest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Node:
    """A branching or ending node and the edge above it, from depth ``top`` to ``depth``."""

    __slots__ = ("top", "depth", "keys", "words", "conv", "below", "ends")

    def __init__(self, top: int, depth: int, keys: list[bytes], words: list[int], conv: int | None):
        self.top, self.depth, self.keys, self.words, self.conv = top, depth, keys, words, conv
        self.below: dict[bytes, Node] = {}
        self.ends: list[int | None] = []


class ZFastTrie:
    """A compacted trie of sequences, given as the digests of all their beginnings."""

    def __init__(self):
        self.root = Node(-1, 0, [ROOT], [0], None)
        self.handles: dict[bytes, Node] = {}
        self.turns = 0

    def hang(self, node: Node) -> None:
        self.handles[node.keys[fattest(node.top, node.depth)]] = node

    def deepest(self, keys: list[bytes]) -> Node:
        """The deepest node that the sequence passes, by fat binary search."""
        found, low, high = self.root, 0, len(keys) - 1
        while low < high:
            depth = fattest(low, high)
            node = self.handles.get(keys[depth])
            if node and node.depth <= high and node.keys[node.depth] == keys[node.depth]:
                found, low = node, node.depth
            else:
                high = depth - 1
        return found

    def insert(self, conv: int | None, keys: list[bytes], words: list[int]) -> None:
        """Add a sequence; ``keys`` starts with the root's digest."""
        if not self.turns and not self.root.ends:
            self.root.conv = conv
        self.turns += len(keys)
        node, last = self.deepest(keys), len(keys) - 1
        if node.depth < last:
            edge = node.below.get(keys[node.depth + 1])
            if edge:
                node = self.split(node, edge, keys)
            if node.depth < last:
                leaf = Node(node.depth, last, keys, words, conv)
                node.below[keys[node.depth + 1]] = leaf
                self.hang(leaf)
                node = leaf
        node.ends.append(conv)

    def split(self, above: Node, edge: Node, keys: list[bytes]) -> Node:
        """Put a node on ``edge`` where the sequence leaves it."""
        low, high = edge.top + 1, min(edge.depth - 1, len(keys) - 1)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if edge.keys[middle] == keys[middle] else (low, middle - 1)
        del self.handles[edge.keys[fattest(edge.top, edge.depth)]]
        node = Node(edge.top, low, edge.keys, edge.words, edge.conv)
        above.below[keys[edge.top + 1]] = node
        edge.top = low
        node.below[edge.keys[low + 1]] = edge
        self.hang(node)
        self.hang(edge)
        return node

    def rows(self, trie: int) -> pa.RecordBatch:
        """All nodes depth first, with every edge expanded to a row for each turn."""
        found, stack = [], [(self.root, -1)]
        while stack:
            node, parent = stack.pop()
            for depth in range(node.top + 1, node.depth + 1):
                found.append((parent, depth, node.keys[depth], node.conv, node.words[depth],
                              node.ends if depth == node.depth else []))
                parent = len(found) - 1
            stack += [(below, parent) for below in node.below.values()]
        size, convs = [1] * len(found), [len(row[5]) for row in found]
        for at in range(len(found) - 1, 0, -1):
            parent = found[at][0]
            size[parent] += size[at]
            convs[parent] += convs[at]
        parent, depth, key, conv, words, ends = zip(*found, strict=True)
        columns = [[trie] * len(found), range(len(found)), size, parent, depth, key, conv, convs, words, ends]
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.int64(),
                 pa.int64(), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)],
                                          names=[part.split()[0] for part in NODES.split(", ")])


def grow_tries(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Insert conversations, whose rows (conv, turn's digest or null, words) follow each other.

    A trie is written out once it holds ``limit`` turns.
    """
    first = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 32
    trie, made, conv, keys, words = ZFastTrie(), 0, None, None, None
    for batch in batches:
        for own, digest, count in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            if keys is None or own != conv:
                if keys:
                    trie.insert(conv, keys, words)
                    if trie.turns >= limit:
                        yield trie.rows(first + made)
                        trie, made = ZFastTrie(), made + 1
                conv, keys, words = own, [ROOT], [0]
            if digest is not None:
                keys.append(hashlib.md5(keys[-1] + digest).digest())
                words.append(count)
    if keys:
        trie.insert(conv, keys, words)
        yield trie.rows(first + made)


def add_up_below(frame: pd.DataFrame) -> pd.DataFrame:
    """Sums over everything below each node of one trie, and the smallest id of its parent.

    ``owned`` marks the one row, among those of all tries, that stands for a node.
    """
    frame = frame.sort_values("at")
    at, size, parent = (frame[c].to_numpy() for c in ("at", "size", "parent"))
    owned, words = frame["owned"].to_numpy(), frame["words"].to_numpy()

    def below(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[at + size] - total[at]

    smallest = frame["smallest"].astype("Int64")
    return pd.DataFrame({
        "key": frame["key"], "depth": frame["depth"], "smallest": smallest,
        "above": smallest.take(np.maximum(parent, 0)).where(parent >= 0).array, "n_convs": frame["n_convs"],
        "n_children": np.bincount(parent[owned & (parent >= 0)], minlength=len(frame)),
        "n_leaves": below(owned & frame["childless"].to_numpy()),
        "saved": below(frame["n_convs"].to_numpy() * words - owned * words)})


def digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each key, whose rows follow each other in order."""
    key, digest = None, None
    for batch in batches:
        done = []
        for own, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if own != key:
                if digest:
                    done.append((key, digest.hexdigest()))
                key, digest = own, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(",".join(map(str, ids)).encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done, strict=True)], names=["key", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([digest.hexdigest()])], names=["key", "ends_sha256"])


def shared_beginnings(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str,
                      ids: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations, the empty one included.

    Turns go by ``turn_col``, null first, equal ones by role and then in a fixed order; null
    roles and texts are empty.  ``ids`` may name conversations without turns in its column ``id_col``.  Rows with a
    null id are one conversation, which counts but is not among the ended ids.

    Returns the smallest ``conv_id`` that begins so, ``depth`` in turns, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (endings below that nothing continues),
    ``saved_tokens`` (words that need not be read again if all shared turns from here on are
    read once) and ``ends_sha256`` of the ids of conversations that end here.  No rows give none.

    A task holds 16 bytes for each turn of its longest conversation.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    rows = ready(turns).select(F.col(id_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"),
                               role.alias("role"), digest.alias("digest"),
                               F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("words"))
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col(id_col).cast("long").alias("conv")).distinct(), allowMissingColumns=True)
    # Neighbouring ids meet in one trie, and the lists of ended ids follow each other.
    sorted_rows = rows.repartitionByRange("conv").sortWithinPartitions(
        F.asc_nulls_last("conv"), "turn", "role", "digest")
    nodes = materialize(sorted_rows.select("conv", "digest", "words").mapInArrow(
        partial(grow_tries, limit=TRIE_TURNS), NODES))

    same = Window.partitionBy("key")
    marked = nodes.drop("ends").withColumns({
        "owned": F.row_number().over(same.orderBy("conv", "trie")) == 1,
        "smallest": F.min("conv").over(same), "childless": F.max("size").over(same) == 1})
    summed = marked.groupBy("trie").applyInPandas(
        add_up_below, "key binary, depth long, smallest long, above long, n_convs long, n_children long, "
                      "n_leaves long, saved long")
    merged = summed.groupBy("key").agg(
        F.min("smallest").alias("conv_id"), F.min("depth").alias("depth"), F.min("above").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves")], F.sum("saved").alias("saved_tokens"))
    ended = (nodes.where("size(ends) > 0").select("key", F.filter("ends", lambda x: x.isNotNull()).alias("ends"), "conv", "trie")
             .where("size(ends) > 0").repartition("key").sortWithinPartitions("key", F.col("ends")[0]).select("key", "ends")
             .mapInArrow(digest_ends, "key binary, ends_sha256 string"))
    return merged.join(ended, "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
