"""Helpers shared by the training-data operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordercast.session import ship_package

#: A word is a run of anything but space, tab, line feed, vertical tab, form feed and return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One Parquet table of the folder ``root``."""
    return spark.read.parquet(f"{root}/{table}.parquet")


def ready(df: DataFrame) -> DataFrame:
    """Make this package importable on the executors before Python runs there."""
    ship_package(df.sparkSession)
    return df


def utf8(text: str) -> Column:
    """The column's text as UTF-8 bytes, null read as empty."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def blocks_for(df: DataFrame, text: str, block_bytes: int) -> int:
    """How many blocks of about ``block_bytes`` hold the column's text."""
    total = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(1, math.ceil(total / block_bytes))


def cuts(sizes: np.ndarray, limit: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``limit`` bytes, or one long row, each."""
    edges = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    yield from zip([0, *edges.tolist()], [*edges.tolist(), len(sizes)], strict=True)


def slices(frames: Iterator[pd.DataFrame], column: str) -> Iterator[pd.DataFrame]:
    """Cut batches so that the texts in ``column`` are few at a time."""
    for frame in frames:
        if len(frame):
            for a, b in cuts(frame[column].str.len().to_numpy()):
                yield frame.iloc[a:b]


def map_texts(df: DataFrame, text: str, judge: Callable[[list[str]], list], added: T.StructType,
              limit: int = 4 << 20) -> DataFrame:
    """Append the columns that ``judge`` gives for a list of texts, null read as empty.

    The columns of ``df`` pass unchanged, whatever their names and types.  A list holds about
    ``limit`` bytes of text, or one long text.
    """
    place = [c.lower() for c in df.columns].index(text.lower())
    rows = df.toDF(*[f"column_{i}" for i in range(len(df.columns))])
    out = T.StructType([*rows.schema.fields, *[T.StructField(f"added_{f.name}", f.dataType) for f in added]])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for a, b in cuts(pc.fill_null(pc.binary_length(batch.column(place)), 0).to_numpy(), limit):
                    part = batch.slice(a, b - a)
                    found = judge([t or "" for t in part.column(place).to_pylist()])
                    yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, found)], names=out.names)

    return ready(rows).mapInArrow(apply, out).toDF(*df.columns, *added.names)


def count_below(bounds: list, value: Column, inclusive: bool = False, step: int = 64) -> Column:
    """How many of the sorted ``bounds`` are below ``value``; two short searches per row."""
    if not bounds:
        return F.lit(0)
    test = (lambda x: x <= value) if inclusive else (lambda x: x < value)
    whole = F.array(*map(F.lit, bounds))
    if len(bounds) <= step:
        return F.size(F.filter(whole, test))
    before = F.size(F.filter(F.array(*map(F.lit, bounds[step - 1::step])), test)) * step
    return before + F.size(F.filter(F.slice(whole, before + 1, F.lit(step)), test))
