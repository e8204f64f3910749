"""Readers for the workload's tables and for user-supplied files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_LINE_COLUMNS = ("PONumber", "OrderDate", "SkuName", "SupplierName", "NoOfPItems")

# Raw order lines as delivered: every business cell is text.
ORDER_LINE_CELLS = T.StructType([T.StructField(c, T.StringType()) for c in ORDER_LINE_COLUMNS])
RAW_ORDER_LINES = T.StructType(
    ORDER_LINE_CELLS.fields
    + [T.StructField("batch_file", T.StringType()),
       T.StructField("loaded_at", T.TimestampNTZType())])


class MissingColumnsError(ValueError):
    """Raised when a table lacks columns a job needs; lists all of them."""


def require_columns(df: DataFrame, required) -> DataFrame:
    """Fail, naming every missing column, unless ``required`` all exist."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"Missing required columns: {missing}")
    return df


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(root, name))


def po_lines(spark: SparkSession, root: str) -> DataFrame:
    df = load_table(spark, root, "po_lines")
    require_columns(df, ORDER_LINE_COLUMNS)
    return df


def csv_reader(spark: SparkSession):
    """CSV with a header row; cells may be quoted and hold commas, doubled quotes and line breaks."""
    return spark.read.options(header=True, multiLine=True, quote='"', escape='"',
                              ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one source file or folder, choosing the reader by extension.

    ``.csv`` is read with a header row (with ``schema`` if given, else every
    column as text); ``.parquet`` as Parquet; ``.xlsx`` through the workbook
    reader.  Any other extension is refused.
    """
    ext = os.path.splitext(path.rstrip("/"))[1].lower()
    if ext == ".csv":
        reader = csv_reader(spark)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.csv(path)
    if ext == ".parquet":
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    if ext == ".xlsx":
        from ordercast.sources.workbooks import ingest_workbooks
        return ingest_workbooks(spark, path)
    raise ValueError(f"Unsupported file format: {ext or '(none)'}")
