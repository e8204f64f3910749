"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ordercast",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    The time zone is pinned to UTC because every timestamp in the workload is
    zone-less; the jobs never depend on the machine's zone.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Jobs never fall back to a machine-local folder: on a cluster every
    executor must see what another wrote.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/ordercast/{job}/{uuid.uuid4().hex}"


def stable_dir(spark: SparkSession, kind: str, root: str) -> str:
    """A folder under the shared folder that is the same for every run over ``root``."""
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/ordercast/{kind}/{digest}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the shared folder as the context's checkpoint folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def materialize(df):
    """Reliably checkpoint ``df`` into the shared folder and cut its lineage.

    Used where one intermediate feeds several branches of a job: it is
    computed once, and a lost executor re-reads it from shared storage
    instead of recomputing the whole plan.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a Python package importable on every executor (``addPyFile`` of a zip).

    Grouped and mapped pandas functions are pickled by reference to their
    modules, so executors must import the package that defines them.  The
    zip is built once per session on the driver; Spark distributes it.
    """
    package_dir = os.path.abspath(package_dir or os.path.dirname(__file__))
    key = f"{spark.sparkContext.applicationId}:{package_dir}"
    if key in _SHIPPED:
        return
    name = os.path.basename(package_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="pyfiles-"), f"{name}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(key)

