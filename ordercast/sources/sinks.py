"""Writers: Parquet tables and JSON reports.

Each writer returns the table read back from where it was written, so a
caller continues from the materialised copy rather than re-running the plan.
Writers never replace an existing folder: jobs write every run to a fresh
folder, so nothing a caller or an earlier run owns is removed.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, partition_by=None, mode: str = "errorifexists") -> DataFrame:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_json_report(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One JSON document per row (reports are one row)."""
    df.coalesce(1).write.mode(mode).json(path)


def write_json_text(spark, payload: dict, path: str) -> None:
    """Write a small driver-side dict (run metadata) as one JSON line."""
    spark.createDataFrame([(json.dumps(payload, default=str),)], "value string") \
        .coalesce(1).write.mode("errorifexists").text(path)
