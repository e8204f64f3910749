"""Prepare a text corpus for training, stage by stage.

Documents without an identifiable language go, repeated passages are deleted, one
document of each near-duplicate group stays, the sources are mixed to their weights, and
the texts are encoded.  Every stage reads what the stage before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordercast.llm.languages import drop_unidentified
from ordercast.llm.mixing import repeat_to_weights
from ordercast.llm.pieces import default_model, encode_texts
from ordercast.llm.repeated_lines import drop_repeated_lines
from ordercast.llm.simhash import keep_first_of_groups
from ordercast.session import run_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_unidentified(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_repeated_lines(docs)


def deduplicate_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group within four bits, by four-word shingles."""
    return keep_first_of_groups(docs, words=4, distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return repeat_to_weights(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return encode_texts(docs, "doc_id", "text", default_model())


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", deduplicate_lines),
    ("near-duplicate removal", deduplicate_documents),
    ("mixing to weights", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each written as Parquet and reread."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
