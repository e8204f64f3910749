"""Model-registry jobs: resolve current versions, register a new version per key."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ordercast.session import run_dir
from ordercast.sources import registry, tables

# Registration time of the stand-in run that re-registers every key.
STAND_IN_RUN_AT = dt.datetime(2025, 2, 1, 0, 0, 0)


def latest_registry_versions(spark: SparkSession, root: str) -> DataFrame:
    """Current model per (series, dataset, model_type), retried uploads settled."""
    return registry.latest_versions(tables.load_table(spark, root, "model_registry"))


def register_models(spark: SparkSession, root: str, registry_dir: str | None = None,
                    registered_at: dt.datetime = STAND_IN_RUN_AT) -> DataFrame:
    """Register one new version of every key found in the registry; append it.

    The registry table starts as a copy of ``model_registry`` in
    ``registry_dir`` (default: a fresh folder under the shared folder), and
    the new rows are appended to it.
    """
    registry_dir = registry_dir or run_dir(spark, "model_registry")
    existing = tables.load_table(spark, root, "model_registry")
    reg = registry.ModelRegistry(spark, f"{registry_dir}/registry")
    reg.append(existing)
    keys = existing.select(*registry.KEY).distinct()
    new = reg.register(keys, registered_at)
    return new.select("series", "dataset", "model_type", "version", "model_name", "registered_at")
