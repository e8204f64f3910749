"""Append-only metrics table: one row per run, dataset, series, model and metric."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class MetricsLog:
    """Metrics of training runs at ``path``; runs are appended, never rewritten."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def append(self, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)
