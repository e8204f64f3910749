"""Language identification by mixture inference.

A document is taken as a mixture of languages: each word comes from one of them,
with a likelihood from hashed letter trigrams.  Expectation-maximisation estimates
the document's proportions; languages leave the mixture, smallest first, as long as
the likelihood falls by less than the penalty for a parameter saved.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordercast.llm.common import map_texts, read, ready, slices

#: Hashed trigrams; the model has this many numbers per language.
TRIGRAMS = 1 << 16
#: Distinct labelled texts per language that the model learns from, on average.
SAMPLE = 3000
ROUNDS = 8
#: Bytes of text whose mixtures are estimated together; they take about 45 times as much memory.
TOGETHER = 512 << 10
UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")


def letter_words(text: str | None) -> list[str]:
    words = LETTERS.findall(text.lower()) if text else []
    if any(map(str.isalpha, words)) or any(c.isalpha() for w in words for c in w):
        return words
    return []


def trigrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams of all words, a space on either side, and where each word starts."""
    data = np.frombuffer((" " + " ".join(words) + "  ").encode(), np.uint8).astype(np.uint32)
    mixed = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1)
    starts = np.flatnonzero(data[:-2] == 32)[:len(words)]
    return (mixed >> np.uint32(16))[:-1], starts


def count_trigrams(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in slices(frames, "text"):
        for lang, own in frame.groupby("lang"):
            words = [w for t in own["text"] for w in letter_words(t)]
            if words:
                counts = np.bincount(trigrams(words)[0], minlength=TRIGRAMS)
                seen = np.flatnonzero(counts)
                yield pd.DataFrame({"lang": lang, "gram": seen, "n": counts[seen]})


def learn_languages(docs: DataFrame, text_col: str, lang_col: str, sample: int = SAMPLE
                    ) -> tuple[list[str], np.ndarray]:
    """Learn each label's trigram log likelihoods from about ``sample`` of its distinct texts."""
    rows = ready(docs).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
                              ).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in rows.select("lang", F.xxhash64("text")).distinct()
             .groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return [], np.zeros((TRIGRAMS, 0), np.float32)
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample / n))])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
    counts = (rows.where(drawn).distinct().mapInPandas(count_trigrams, "lang string, gram int, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(counts["lang"].unique())
    table = np.full((TRIGRAMS, len(langs)), 0.1)
    table[counts["gram"], np.searchsorted(langs, counts["lang"])] += counts["n"]
    return langs, np.log(table / table.sum(axis=0)).astype(np.float32)


def proportions(likely: np.ndarray, doc: np.ndarray, starts: np.ndarray, share: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation for many documents at once: proportions and log likelihoods.

    ``likely`` holds the words' likelihoods; languages with share 0 stay out.
    """
    sizes = np.diff(np.append(starts, len(doc)))[:, None]
    for _ in range(ROUNDS):
        joint = likely * share[doc]
        total = joint.sum(axis=1, keepdims=True)
        share = np.add.reduceat(joint / total, starts) / sizes
    total = np.einsum("wl,wl->w", likely, share[doc])
    return share, np.add.reduceat(np.log(total), starts)


def choose_languages(table: np.ndarray, texts: list[list[str]]) -> np.ndarray:
    """Proportions of the chosen languages for each list of words, none of them empty."""
    grams, word_starts = trigrams([w for t in texts for w in t])
    scores = np.add.reduceat(table[grams], word_starts).astype(np.float64)
    # A floor keeps one odd word from ruling a language out.
    likely = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -20))
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes) - sizes
    doc = np.repeat(np.arange(len(texts)), sizes)
    share, fit = proportions(likely, doc, starts,
                             np.full((len(texts), table.shape[1]), 1 / table.shape[1]))
    active = np.ones(share.shape, bool)
    trying = np.arange(len(texts))
    while len(trying := trying[active[trying].sum(axis=1) > 1]):
        least = np.where(active[trying], share[trying], 2).argmin(axis=1)
        fewer = active[trying].copy()
        fewer[np.arange(len(trying)), least] = False
        start = np.where(fewer, share[trying] + 1e-3, 0)
        own = np.isin(doc, trying)
        n = sizes[trying]
        new, new_fit = proportions(likely[own], np.repeat(np.arange(len(trying)), n),
                                   np.cumsum(n) - n, start / start.sum(axis=1, keepdims=True))
        better = new_fit >= fit[trying] - 0.5 * np.log(n + 1) - 1
        trying = trying[better]
        share[trying], fit[trying], active[trying] = new[better], new_fit[better], fewer[better]
    return share


def identify(docs: DataFrame, text_col: str, langs: list[str], table: np.ndarray) -> DataFrame:
    """Predict the language of every text; adds ``lang_pred`` and ``score`` to the columns.

    ``lang_pred`` is the main language of the mixture and ``score`` its proportion.
    ``und`` with score 0 where a text is null or has no letter, or nothing was learned.
    """
    model = docs.sparkSession.sparkContext.broadcast((langs, table))

    def predict(texts: list[str]) -> list:
        names, likelihoods = model.value
        words = [letter_words(t) for t in texts]
        known = [i for i, w in enumerate(words) if w and names]
        best, score = [UNKNOWN] * len(words), np.zeros(len(words))
        if known:
            share = choose_languages(likelihoods, [words[i] for i in known])
            score[known] = np.clip(share.max(axis=1), 0, 1)
            for i, k in zip(known, share.argmax(axis=1), strict=True):
                best[i] = names[k]
        return [best, score]

    return map_texts(docs, text_col, predict, T.StructType().add("lang_pred", "string").add("score", "double"),
                     TOGETHER)


def detect_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language, learning from two thirds of the labelled ones."""
    docs = read(spark, root, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    langs, table = learn_languages(docs.where("not held_out"), "text", "lang")
    return identify(docs.select("doc_id", "held_out", "text"), "text", langs, table).drop("text")


def drop_unidentified(docs: DataFrame, learn: Column | None = None) -> DataFrame:
    """Keep the documents whose text has an identifiable language; columns are unchanged.

    Learns from ``lang``.  Without a label, every text with a letter stays.
    """
    langs, table = learn_languages(docs if learn is None else docs.where(learn), "text", "lang")
    if not langs:
        langs, table = ["any"], np.zeros((TRIGRAMS, 1), np.float32)
    judged = identify(docs, "text", langs, table)
    names = [f"column_{i}" for i in range(len(judged.columns))]
    return judged.toDF(*names).where(F.col(names[-2]) != UNKNOWN).select(names[:-2]).toDF(*docs.columns)
