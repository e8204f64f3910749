"""Language-model scoring by context-tree weighting.

Every byte is coded as eight binary decisions, each with its own context tree
over the preceding bytes.  A node estimates its bit by Krichevsky-Trofimov from
the training counts; weights from the tree's own sequence probabilities mix the
nodes of all depths (Willems, Shtarkov and Tjalkens 1995).  The tree is frozen
after training, so a text's code length does not depend on other scored texts.

The counts never meet in one place.  Texts are dealt into blocks; a block sends
each distinct gram (context and byte) and each distinct word once, with its
training count, to the bucket that owns it.  Buckets hold whole subtrees: grams
that share their three latest context bytes, at most 256^3 of them, however
large the corpus.  They answer each block with the code lengths it asked for.
Only the nodes above, at most 65,536 contexts of two bytes, are gathered and
broadcast.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain, filterfalse

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.llm.common import blocks_for, read, ready, utf8
from ordercast.session import materialize

#: Context bytes, and how many of them the gathered upper part of the tree covers.  Seven fit a
#: 64-bit key with the byte that follows; the grams to count, send and answer grow with each.
DEPTH, UPPER = 5, 2
#: Text per block; a block's grams and words are counted and answered together.
BLOCK_BYTES = 15 << 20
#: Bytes of text turned into grams at a time.
CHUNK = 2 << 20
PAD = b"\n" * DEPTH

Nodes = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def pack(values: np.ndarray) -> bytes:
    """Compress an array by the differences of its neighbours."""
    return zlib.compress(np.diff(values, prepend=values.dtype.type(0)).tobytes(), 1)


def unpack(data: bytes, dtype) -> np.ndarray:
    return np.cumsum(np.frombuffer(zlib.decompress(data), dtype), dtype=dtype)


def words_of(text: bytes) -> list[bytes]:
    return text.lower().split()


def merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else []
    return (keys[starts], np.add.reduceat(counts[order], starts)) if len(keys) else (keys, counts)


def grams(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per chunk, each predicted byte with its context as one number, and its text's index.

    Texts come as words joined by one space and closed by a line feed; the context
    before a text is line feeds.
    """
    part, owner, size = [], [], 0

    def flush():
        data = np.frombuffer(b"".join(part), np.uint8).astype(np.uint64)
        sizes = np.array([len(p) for p in part])
        key = np.zeros(len(data) - DEPTH, np.uint64)
        for i in range(DEPTH + 1):
            key = (key << np.uint64(8)) | data[i:len(data) - DEPTH + i]
        own = np.repeat(np.array(owner), sizes)[DEPTH:]
        use = np.ones(len(data), bool)
        for k in range(DEPTH):
            use[np.cumsum(sizes) - sizes + k] = False
        return key[use[DEPTH:]], own[use[DEPTH:]]

    for i, text in enumerate(texts):
        for at in range(0, len(text), CHUNK):
            before = PAD if at == 0 else text[at - DEPTH:at]
            part.append(before + text[at:at + CHUNK])
            owner.append(i)
            size += len(part[-1])
            if size >= CHUNK:
                yield flush()
                part, owner, size = [], [], 0
    if part:
        yield flush()


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.diff(np.append(starts, len(keys)))


def word_key(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after six steps of the recurrence; exact to 1e-12 from 0.5 on."""
    z = x + 6
    low = np.log(x) + np.log(x + 1) + np.log(x + 2) + np.log(x + 3) + np.log(x + 4) + np.log(x + 5)
    return ((z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi)
            + 1 / (12 * z) - 1 / (360 * z ** 3) + 1 / (1260 * z ** 5) - low)


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the KT estimator gives to a sequence with these counts."""
    return (log_gamma(zeros + 0.5) + log_gamma(ones + 0.5)
            - log_gamma(zeros + ones + 1.0) - math.log(math.pi))


def leaf_nodes(keys: np.ndarray, counts: np.ndarray) -> list[Nodes]:
    """Deepest nodes of the eight trees from sorted grams: ids, zeros, ones, no children."""
    out, ids, total = [], keys, counts.astype(float)
    for _ in range(8):
        parent = ids >> np.uint64(1)
        starts = np.flatnonzero(np.concatenate([[True], parent[1:] != parent[:-1]]))
        ones = np.add.reduceat(np.where(ids & np.uint64(1), total, 0.0), starts)
        total = np.add.reduceat(total, starts)
        ids = parent[starts]
        out.append((ids, total - ones, ones, np.full(len(ids), np.nan)))
    return out[::-1]


def weigh(nodes: Nodes) -> tuple[np.ndarray, np.ndarray]:
    """Log weighted probability of each node, and the share of its own estimate."""
    _, zeros, ones, below = nodes
    own = log_kt(zeros, ones)
    leaf = np.isnan(below)
    below = np.where(leaf, own, below)
    share = 1 / (1 + np.exp(np.clip(below - own, -700, 700)))
    return (np.where(leaf, own, np.logaddexp(own, below) - math.log(2)),
            np.where(leaf, 1.0, share))


def shorten(nodes: Nodes, weighted: np.ndarray, bits: int) -> Nodes:
    """The parents of ``nodes``: drop the oldest context byte and add up."""
    ids, back = np.unique(nodes[0] & np.uint64((1 << bits) - 1), return_inverse=True)
    add = lambda v: np.bincount(back, v, len(ids))
    return ids, add(nodes[1]), add(nodes[2]), add(weighted)


def climb(trees: list[Nodes], deepest: int, top: int) -> tuple[list, list[Nodes]]:
    """Tables of the levels ``deepest`` down to ``top``, deepest first, and the parents above.

    A table holds, per bit, ids, the estimate of a one, and the estimate's share.
    """
    tables = []
    for depth in range(deepest, top - 1, -1):
        table, parents = [], []
        for bit, nodes in enumerate(trees):
            weighted, share = weigh(nodes)
            table.append((nodes[0], (nodes[2] + 0.5) / (nodes[1] + nodes[2] + 1), share))
            if depth:
                parents.append(shorten(nodes, weighted, 8 * (depth - 1) + bit))
        tables.append((depth, table))
        trees = parents
    return tables, trees


def code_lengths(keys: np.ndarray, tables: list) -> np.ndarray:
    """Bits to code each gram's last byte after its context, mixing all depths seen."""
    total = np.zeros(len(keys))
    for bit in range(8):
        one = np.full(len(keys), np.nan)
        for depth, table in tables:
            ids, estimate, share = table[bit]
            if not len(ids):
                continue
            node = (keys & np.uint64((1 << 8 * (depth + 1)) - 1)) >> np.uint64(8 - bit)
            at = np.minimum(np.searchsorted(ids, node), len(ids) - 1)
            mixed = np.where(np.isnan(one), estimate[at],
                             share[at] * estimate[at] + (1 - share[at]) * one)
            one = np.where(ids[at] == node, mixed, one)
        one = np.where(np.isnan(one), 0.5, one)
        is_one = (keys >> np.uint64(7 - bit)) & np.uint64(1)
        total -= np.log2(np.where(is_one, one, 1 - one))
    return total


def by_bucket(mix: np.ndarray, buckets: int) -> list[np.ndarray]:
    """Positions of the entries that each bucket owns, in order."""
    owner = ((mix * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)) % np.uint64(buckets)
    order = np.argsort(owner, kind="stable")
    return np.split(order, np.searchsorted(owner[order], np.arange(1, buckets, dtype=np.uint64)))


def count_block(frame: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """A block's distinct grams and words with their training counts, by owning bucket."""
    rows, keys, counts = [], [], []
    block = int(frame["block"].iloc[0])
    words, unlearned, n_train = Counter(), set(), 0
    for learn in (True, False):
        texts = []
        for text in frame["text"][frame["learn"] == learn]:
            found = words_of(text)
            if learn:
                words.update(found)
                n_train += len(found) + 1
            else:
                unlearned.update(found)
            texts.append(b" ".join(found) + b"\n")
        for key, _ in grams(texts):
            k, n = distinct(key)
            keys.append(k)
            counts.append(n if learn else np.zeros_like(n))
            if len(keys) >= 8:
                k, n = merged(np.concatenate(keys), np.concatenate(counts))
                keys, counts = [k], [n]
    k, n = merged(np.concatenate(keys), np.concatenate(counts))
    subtree = (k >> np.uint64(8)) & np.uint64((1 << 8 * (UPPER + 1)) - 1)
    words.update(dict.fromkeys(list(filterfalse(words.__contains__, unlearned)), 0))
    w = np.fromiter(map(word_key, words), np.uint64, len(words))
    w, c = merged(w, np.fromiter(words.values(), np.int64, len(words)))
    for kind, key, count, mix in (("gram", k, n, subtree), ("word", w, c, w)):
        for b, pick in enumerate(by_bucket(mix, buckets)):
            if len(pick):
                rows.append((kind, b, block, pack(key[pick]), pack(count[pick])))
    rows.append(("tokens", 0, block, b"", pack(np.array([n_train]))))
    return pd.DataFrame(rows, columns=["kind", "bucket", "block", "keys", "counts"])


def owned(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[str, pd.DataFrame, np.ndarray, np.ndarray]]:
    """Each bucket of a partition, with its distinct keys and their counts over all blocks."""
    rows = pd.concat(list(frames) or [pd.DataFrame(columns=["kind", "bucket"])])
    for (kind, _), asked in rows.groupby(["kind", "bucket"]):
        if kind != "tokens":
            keys = np.concatenate([unpack(x, np.uint64) for x in asked["keys"]])
            counts = np.concatenate([unpack(x, np.int64) for x in asked["counts"]])
            yield kind, asked, *merged(keys, counts)


def grow(keys: np.ndarray, counts: np.ndarray) -> tuple[list, list[Nodes]]:
    seen = counts > 0
    if not seen.any():
        return [], []
    return climb(leaf_nodes(keys[seen], counts[seen]), DEPTH, UPPER + 1)


def summarise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What the buckets pass up: distinct training words, and the parents of their subtrees."""
    for kind, _, keys, counts in owned(frames):
        if kind == "word":
            yield pd.DataFrame({"bit": [-1], "node": [0], "zeros": [float((counts > 0).sum())],
                                "ones": [0.0], "below": [0.0]})
            continue
        for bit, (ids, zeros, ones, below) in enumerate(grow(keys, counts)[1]):
            yield pd.DataFrame({"bit": bit, "node": ids.astype(np.int64), "zeros": zeros,
                                "ones": ones, "below": below})


def answer(frames: Iterator[pd.DataFrame], upper) -> Iterator[pd.DataFrame]:
    """Send every block the code lengths of its grams and the counts of its words."""
    for kind, asked, keys, counts in owned(frames):
        values = counts.astype(np.float64)
        if kind == "gram":
            values = code_lengths(keys, grow(keys, counts)[0] + upper.value)
        for block, own in zip(asked["block"], asked["keys"], strict=True):
            found = values[np.searchsorted(keys, unpack(own, np.uint64))]
            # The block can list its words again as it sent them; grams would take it longer.
            gram = kind == "gram"
            yield pd.DataFrame({"block": [block], "kind": [kind], "bucket": [asked["bucket"].iloc[0]],
                                "keys": [own if gram else b""],
                                "values": [found.astype(np.float32).tobytes() if gram
                                           else pack(found.astype(np.int64))]})


class Lookup:
    """Values by key for many keys at once: a table by hash, and a search for what it lacks."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.shift = np.uint64(64 - max(4, (4 * len(keys)).bit_length()))
        self.table = np.zeros(1 << int(64 - self.shift), np.int32)
        self.table[self.slot(self.keys)] = np.arange(len(keys))

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        at = self.table[self.slot(keys)]
        other = np.flatnonzero(self.keys[at] != keys)
        at[other] = np.searchsorted(self.keys, keys[other])
        return self.values[at]


def score_block(docs: pd.DataFrame, answers: pd.DataFrame, buckets: int, n: int, v: int, ends: int
                ) -> pd.DataFrame:
    """Score the texts of one block with the answers to its questions."""
    grams_of, words_in = answers[answers["kind"] == "gram"], answers[answers["kind"] == "word"]
    lengths = Lookup(np.concatenate([unpack(x, np.uint64) for x in grams_of["keys"]]),
                     np.concatenate([np.frombuffer(x, np.float32) for x in grams_of["values"]]))
    split = [words_of(t) for t in docs["text"]]
    sizes = np.array([len(x) for x in split])
    owner = np.repeat(np.arange(len(docs)), sizes)
    place = {w: i for i, w in enumerate(set(chain.from_iterable(split)))}
    hashes, back = np.unique(np.fromiter(map(word_key, place), np.uint64, len(place)), return_inverse=True)
    counts, owned_by = np.zeros(len(hashes), np.int64), by_bucket(hashes, buckets)
    for bucket, values in zip(words_in["bucket"], words_in["values"], strict=True):
        counts[owned_by[bucket]] = unpack(values, np.int64)
    counts = counts[back][np.fromiter(map(place.__getitem__, chain.from_iterable(split)), np.int64, len(owner))]
    bits = np.zeros(len(docs))
    for key, text in grams([b" ".join(x) + b"\n" for x in split]):
        bits += np.bincount(text, lengths[key], len(docs))
    sum_up = lambda values: np.bincount(owner, values, len(docs))
    return pd.DataFrame({
        "id": docs["id"], "held_out": ~docs["learn"].astype(bool), "n_tokens": sizes + 1,
        "n_known": sum_up(counts > 0).astype(np.int64) + (ends > 0), "train_tokens": n,
        "base_score": sum_up(np.log10((counts + 1) / (n + v + 1))) + math.log10((ends + 1) / (n + v + 1)),
        "score": -bits * math.log10(2),
        "bits_per_byte": bits / [sum(map(len, x)) + max(len(x), 1) for x in split]})


def score_texts(docs: DataFrame, id_col: str, text_col: str, learn: Column) -> DataFrame:
    """Score every text with a context tree learned from the rows where ``learn`` is true.

    A text is its words, A-Z lower-cased, joined by one space and closed by an end
    sign; a null text is empty and scores only the end.  ``score`` is the tree's log10
    probability of that text, ``bits_per_byte`` its code length per byte, and
    ``base_score`` the log10 probability under add-one word frequencies.  Repeated rows
    are scored each; without any training row every bit costs one bit.  Words are
    counted by 64-bit hash.  Other columns are ignored.
    """
    spark = ready(docs).sparkSession
    rows = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    blocks = blocks_for(docs, text_col, BLOCK_BYTES)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    asked = materialize(
        rows.groupBy("block").applyInPandas(
            lambda frame: count_block(frame, blocks),
            "kind string, bucket int, block int, keys binary, counts binary")
        .repartition(blocks, "bucket"))
    n = sum(int(unpack(r["counts"], np.int64)[0])
            for r in asked.where("kind = 'tokens'").select("counts").toLocalIterator())
    ends = rows.where("learn").count()
    above = (asked.mapInPandas(summarise, "bit int, node long, zeros double, ones double, below double")
             .groupBy("bit", "node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")])
             .toPandas().sort_values("node"))
    v = int(above.loc[above["bit"] == -1, "zeros"].sum()) + (ends > 0)
    trees = [tuple(above.loc[above["bit"] == bit, c].to_numpy(t) for c, t in
                   (("node", np.uint64), ("zeros", float), ("ones", float), ("below", float)))
             for bit in range(8)]
    upper = spark.sparkContext.broadcast(climb(trees, UPPER, 0)[0])
    answers = asked.mapInPandas(lambda frames: answer(frames, upper),
                                "block int, kind string, bucket int, keys binary, values binary")
    out = (f"id {docs.schema[id_col].dataType.simpleString()}, held_out boolean, n_tokens long, "
           "n_known long, train_tokens long, base_score double, score double, bits_per_byte double")
    return (rows.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInPandas(lambda d, a: score_block(d, a, blocks, n, v, ends), out)
            .withColumnRenamed("id", id_col))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents; six of seven, chosen by the id's checksum, train the model."""
    docs = read(spark, root, "documents")
    return score_texts(docs, "doc_id", "text", F.crc32(F.col("doc_id").cast("string")) % 7 != 2)
