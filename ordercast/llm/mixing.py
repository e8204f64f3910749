"""Mixing sources to target weights by repeating or thinning their documents.

Each source gets a share of the mix by weight.  Its target over its size is the rate
at which its documents repeat: each is taken floor(rate) times, and once more with the
remaining probability, drawn from a hash of its id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.llm.common import WORD_PATTERN, read
from ordercast.operators.splits import row_numbers
from ordercast.session import materialize

#: Weights of the sources in code-point order, repeating; null comes last.
WEIGHTS = (3.0, 1.0, 2.0)
#: Size of the mix against all documents, and the most a source may repeat.
TOTAL, MOST = 1.5, 2.0


def word_count(text_col: str) -> Column:
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, total: float = TOTAL,
                   most: float = MOST) -> DataFrame:
    """Source, its size and its target in words, from rows of (source, size).

    What a source cannot take beyond ``most`` times its size is shared again by weight
    among the others, until none is above.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = row_numbers(sizes.withColumn("absent", F.col("source").isNull()), ["absent", "source"], "rank")
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          F.pmod(F.col("rank") - 1, F.lit(len(weights))).cast("int") + 1)
    ranked = materialize(ranked.select("source", "source_size", weight.alias("weight"),
                                       (F.col("source_size") * most).alias("limit")))
    wanted = (ranked.agg(F.sum("source_size")).first()[0] or 0) * total
    per_weight, full = 0.0, -1
    while True:
        at_limit = F.col("limit") <= F.col("weight") * per_weight
        taken, free, n = ranked.agg(
            F.coalesce(F.sum(F.when(at_limit, F.col("limit"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~at_limit, F.col("weight"))), F.lit(0.0)),
            F.count(F.when(at_limit, 1))).first()
        if n == full or not free:
            return ranked.select("source", "source_size", F.when(at_limit, F.col("limit")).otherwise(
                F.col("weight") * per_weight).alias("target"))
        per_weight, full = (wanted - taken) / free, n


def copies(id_col: str, rate: Column) -> Column:
    """How often a document is taken at ``rate``; the same in every run."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(id_col)), 11) / F.lit(float(1 << 53))
    rate = F.coalesce(rate, F.lit(0.0))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def plan_mix(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """Size, source size, target and number of copies of every document.

    A null text has size 0; null is a source of its own.  Repeated ids are drawn alike.
    """
    sized = materialize(docs.select(F.col(id_col), F.col(source_col).alias("source"),
                                    word_count(text_col).alias("size")))
    targets = source_targets(sized).withColumnRenamed("source", "target_source")
    joined = sized.join(targets, F.col("source").eqNullSafe(F.col("target_source")))
    rate = F.try_divide("target", "source_size")
    return joined.select(id_col, "size", "source_size", "target", copies(id_col, rate).alias("copies"))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """The words that the mix takes of every document."""
    plan = plan_mix(read(spark, root, "documents"), "doc_id", "text", "source")
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"))


def repeat_to_weights(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      source_col: str = "source") -> DataFrame:
    """The mix itself: every document as many times as it is taken, columns unchanged."""
    sized = docs.select(F.col(source_col).alias("source"), word_count(text_col).alias("size"))
    rates = source_targets(sized).select(
        F.col("source").alias("source_to_mix"), F.try_divide("target", "source_size").alias("rate_to_mix"))
    joined = docs.join(rates, docs[source_col].eqNullSafe(F.col("source_to_mix")))
    times = F.array_repeat(F.lit(1), copies(id_col, F.col("rate_to_mix")))
    return joined.withColumn("copy_to_mix", F.explode(times)).select(*docs.columns)
