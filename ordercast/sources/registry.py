"""Model registry as an append-only Parquet table.

A registry row names one model version: ``<stem>_<model_type>_<YYYYmmdd_HHMMSS>``
for a (series, dataset, model_type) key, with its metrics.  New versions are
numbered after the highest existing version of their key (retried uploads
that repeat a version do not matter), computed by one aggregate and a join,
and appended as new files; earlier rows are never rewritten.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordercast.functions.text import file_stem
from ordercast.operators.splits import row_numbers

REGISTRY_SCHEMA = T.StructType([
    T.StructField("registry_id", T.LongType()), T.StructField("model_name", T.StringType()),
    T.StructField("series", T.StringType()), T.StructField("dataset", T.StringType()),
    T.StructField("model_type", T.StringType()), T.StructField("version", T.IntegerType()),
    T.StructField("mae", T.DoubleType()), T.StructField("rmse", T.DoubleType()),
    T.StructField("registered_at", T.TimestampNTZType())])

#: The lasting table also says where the fitted model was saved.
STORED_SCHEMA = T.StructType([*REGISTRY_SCHEMA.fields, T.StructField("model_path", T.StringType())])

KEY = ("series", "dataset", "model_type")


def model_name(series, model_type, registered_at: dt.datetime):
    """``<stem of series>_<model_type>_<YYYYmmdd_HHMMSS>``."""
    stamp = registered_at.strftime("%Y%m%d_%H%M%S")
    return F.concat_ws("_", file_stem(series), model_type, F.lit(stamp))


def latest_versions(registry: DataFrame) -> DataFrame:
    """The current model of every key: highest version, then latest registration, then id."""
    best = F.max_by(F.struct(*[c for c in REGISTRY_SCHEMA.fieldNames() if c not in KEY]),
                    F.struct("version", "registered_at", "registry_id"))
    out = registry.groupBy(*KEY).agg(best.alias("_b"),
                                     F.count_distinct("version").cast("int").alias("n_versions"))
    return out.select(*KEY, F.col("_b.version").alias("version"),
                      F.col("_b.registry_id").alias("registry_id"),
                      F.col("_b.model_name").alias("model_name"),
                      F.col("_b.mae").alias("mae"), F.col("_b.rmse").alias("rmse"),
                      F.col("_b.registered_at").alias("registered_at"), "n_versions")


def next_versions(registry: DataFrame, models: DataFrame, registered_at: dt.datetime) -> DataFrame:
    """Registry rows for ``models`` (key columns plus optional mae, rmse, model_path).

    Each new model's version is one above the highest registered version of
    its key (1 for a new key); ids continue after the largest existing id.
    """
    prior = registry.groupBy(*KEY).agg(F.max("version").alias("_prior"))
    new = models.select(*KEY, *_or_null(models, "mae", "rmse", "model_path")).join(prior, list(KEY), "left")
    top_id = registry.agg(F.coalesce(F.max("registry_id"), F.lit(0)).alias("_top"))
    numbered = row_numbers(new, list(KEY), "_n").crossJoin(F.broadcast(top_id))
    return numbered.select(
        (F.col("_top") + F.col("_n")).cast("long").alias("registry_id"),
        model_name(F.col("series"), F.col("model_type"), registered_at).alias("model_name"),
        *KEY, (F.coalesce(F.col("_prior"), F.lit(0)) + 1).cast("int").alias("version"),
        "mae", "rmse", F.lit(registered_at).cast("timestamp_ntz").alias("registered_at"), "model_path")


def _or_null(rows: DataFrame, *names: str) -> list:
    return [F.col(c) if c in rows.columns else F.lit(None).cast(STORED_SCHEMA[c].dataType).alias(c) for c in names]


class ModelRegistry:
    """An append-only registry table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(STORED_SCHEMA).parquet(self.path)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], STORED_SCHEMA)
            raise

    def append(self, rows: DataFrame) -> None:
        rows.select(*_or_null(rows, *STORED_SCHEMA.fieldNames())).write.mode("append").parquet(self.path)

    def register(self, models: DataFrame, registered_at: dt.datetime) -> DataFrame:
        """Append one new version per model row; return the rows written."""
        new = next_versions(self.read(), models, registered_at)
        staged = self.path.rstrip("/") + f"_staged/{uuid.uuid4().hex}"
        new.write.mode("errorifexists").parquet(staged)
        written = self.spark.read.parquet(staged)
        self.append(written)
        return written

    def find(self, name: str, version: int | None = None):
        """The row of the model ``name``, by default its highest version; an error if there is none."""
        found = self.read().where(F.col("model_name") == name)
        if version is not None:
            found = found.where(F.col("version") == version)
        row = found.orderBy(F.desc("version"), F.desc("registry_id")).first()
        if row is None:
            raise ValueError(f"the registry at {self.path} has no model {name}")
        return row
