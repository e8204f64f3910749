"""Encoding texts into SentencePiece ids and back with a weighted transducer.

The vocabulary is compiled into a trie whose final states write piece ids at the cost
of their scores; characters outside it pass through byte arcs.  Composed with a text,
this gives a lattice, and the encoding is its cheapest path.  A second acceptor, over
pairs of neighbouring pieces, forbids those that merging would have joined otherwise:
a path without such a pair is exactly what byte-pair merging gives.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from ordercast.llm.common import read, ready, slices

SPACE = "▁"
#: A space run belongs to the word after it; pieces never cross from a word to a space.
UNITS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Encodings of words that a worker remembers, twice as many at most, and the longest such word.
#: A word takes about 160 bytes.
REMEMBERED, LONGEST = 300_000, 60


class PieceTransducer:
    """Encoder and decoder compiled from a model file's bytes."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        self.bytes, self.scores, self.trie, self.pairs, self.words = {}, {}, {}, {}, {}
        self.older: dict[str, tuple[int, ...]] = {}
        self.output = [b""] * len(ids)
        self.unknown = self.model.unk_id()
        rules = sentencepiece_model_pb2.ModelProto.FromString(model).normalizer_spec
        self.only_spaces = not (rules.precompiled_charsmap or rules.remove_extra_whitespaces) \
            and rules.add_dummy_prefix and rules.escape_whitespaces
        for i in ids:
            piece = self.model.id_to_piece(i)
            if self.model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.output[i] = bytes([int(piece[3:5], 16)])
            elif not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i)):
                self.scores[piece] = self.model.get_score(i)
                self.output[i] = piece.replace(SPACE, " ").encode()
        for piece in self.scores:
            ends = self.merge(piece)
            if ends:
                state = self.trie
                for char in piece:
                    state = state.setdefault(char, {})
                state[""] = (piece, self.model.piece_to_id(piece), -self.scores[piece], *ends)

    def merge(self, piece: str) -> tuple[list, list] | None:
        """Merge a piece's characters, best score first; None if that gives another result.

        Returns how its first and its last part grow: each state with the score at which
        merging moves on from it.
        """
        parts, first, last = list(piece), [], []
        low_first = low_last = math.inf
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, -math.inf), -i)
                            for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if score == -math.inf:
                return None
            at, low_first, low_last = -at, min(low_first, score), min(low_last, score)
            if at == 0:
                first.append((parts[0], low_first))
                low_first = math.inf
            if at == len(parts) - 2:
                last.append((parts[-1], low_last))
                low_last = math.inf
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [*first, (piece, -math.inf)], [*last, (piece, -math.inf)]

    def may_follow(self, left: tuple, right: tuple) -> bool:
        """Whether merging keeps two pieces apart: their touching parts never join first."""
        ending, beginning, i, j = left[4], right[3], 0, 0
        while True:
            (a, a_until), (b, b_until) = ending[i], beginning[j]
            joined = self.scores.get(a + b, -math.inf)
            if joined > a_until and joined >= b_until and joined > -math.inf:
                return False
            if a_until == b_until == -math.inf:
                return True
            if a_until >= b_until:
                i += 1
            else:
                j += 1

    def arcs(self, unit: str, start: int) -> list[tuple]:
        """The lattice's arcs from one place, the longest piece last."""
        found, state = [], self.trie
        for end in range(start, len(unit)):
            state = state.get(unit[end])
            if state is None:
                break
            if "" in state:
                found.append(state[""])
        if not found:
            spelled = unit[start].encode("utf-8", "replace")
            found.append((unit[start], -1, 0.0, [self.bytes.get(b, self.unknown) for b in spelled]))
        return found

    def cheapest(self, unit: str) -> tuple[int, ...]:
        """Ids along the cheapest path through the lattice of one unit.

        Merging gives every beginning of a text one encoding, so a place is reached by one
        allowed path at most, and no other path can be cheaper.  The search therefore takes
        long pieces first, stops at the end, and never enters a place twice.
        """
        n, pairs = len(unit), self.pairs
        closed, path, open_arcs, at = set(), [], [self.arcs(unit, 0)], 0
        while at < n:
            if not open_arcs[-1]:
                open_arcs.pop()
                at -= len(path.pop()[0])
                continue
            arc = open_arcs[-1].pop()
            end = at + len(arc[0])
            if end in closed:
                continue
            if path and arc[1] >= 0 and path[-1][1] >= 0:
                pair = path[-1][1] << 32 | arc[1]
                allowed = pairs.get(pair)
                if allowed is None:
                    if len(pairs) >= REMEMBERED:
                        pairs.clear()
                    allowed = pairs[pair] = self.may_follow(path[-1], arc)
                if not allowed:
                    continue
            closed.add(end)
            path.append(arc)
            at = end
            if at < n:
                open_arcs.append(self.arcs(unit, at))
        return tuple(chain.from_iterable([a[1]] if a[1] >= 0 else a[3] for a in path))

    def units(self, text: str) -> list[str]:
        """The text as the pieces spell it, a space in front and spaces visible, cut at spaces."""
        if not self.only_spaces:
            return UNITS.findall(self.model.normalize(text))
        if not text:
            return []
        if "  " in text or SPACE in text or text[0] == " " or text[-1] == " ":
            return UNITS.findall(SPACE + text.replace(" ", SPACE))
        return (SPACE + text.replace(" ", " " + SPACE)).split(" ")

    def encode(self, text: str) -> np.ndarray:
        words, units = self.words, self.units(text)
        found = list(map(words.get, units))
        for i, unit in enumerate(units) if None in found else ():
            if found[i] is None:
                found[i] = words.get(unit) or self.older.get(unit) or self.cheapest(unit)
                if len(unit) <= LONGEST:
                    if len(words) >= REMEMBERED:
                        self.older, words = words, {}
                        self.words = words
                    words[unit] = found[i]
        return np.fromiter(chain.from_iterable(found), np.int32)

    def decode(self, ids) -> str:
        """The text of the ids, without the space that encoding puts in front."""
        text = b"".join(map(self.output.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(" ")


_LOADED: dict[int, PieceTransducer] = {}


def transducer(model) -> PieceTransducer:
    """The worker's transducer for a broadcast model, compiled once."""
    data = model.value
    key = hash(data)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = PieceTransducer(data)
    return _LOADED[key]


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_texts(docs: DataFrame, id_col: str, text_col: str, model_file: str) -> DataFrame:
    """Piece ids, their number, and the text decoded from them, for every row.

    Null and empty texts have no pieces and decode to empty.  Repeated rows are encoded
    each; other columns are ignored.
    """
    with open(model_file, "rb") as f:
        model = ready(docs).sparkSession.sparkContext.broadcast(f.read())

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = transducer(model)
        for frame in slices(frames, "text"):
            pieces = [coder.encode(t) for t in frame["text"]]
            yield pd.DataFrame({"id": frame["id"], "pieces": pieces, "n_pieces": [len(p) for p in pieces],
                                "decoded": [coder.decode(p.tolist()) for p in pieces]})

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return (rows.mapInPandas(encode, f"id {kind}, pieces array<int>, n_pieces int, decoded string")
            .withColumnRenamed("id", id_col))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents and decode them again."""
    return encode_texts(read(spark, root, "documents"), "doc_id", "text", default_model())
