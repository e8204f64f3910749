"""Per-series forecaster jobs: tune, backtest, fit, score, blend, forecast, register, log.

A *model run* does all fitting and writes its tables (training rows, per-trial
fold errors, chosen trials, fitted models) under the shared folder.  The
``train_forecasters`` jobs fit anew on every call and add to a lasting registry
and metrics log.  The reports read one finished run over the same input, known by
the input tables' paths and modification times.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ordercast.operators import training
from ordercast.operators.explain import explain_scores
from ordercast.operators.features import holiday_dates
from ordercast.operators.forecast import blend
from ordercast.plans import monthly
from ordercast.session import run_dir, shared_dir, stable_dir
from ordercast.sources import registry, snapshots, storage, tables
from ordercast.sources.metrics_log import MetricsLog
from ordercast.sources.sinks import write_parquet

MODEL_TYPES = {"additive": "prophet", "trees": "xgboost"}


@dataclass
class ModelRun:
    key: str
    rows: DataFrame      # training rows with dataset, position, n, fold bounds
    trials: DataFrame    # one row per (dataset, series, trial)
    fits: DataFrame      # one row per (dataset, series) with fold errors and models
    folder: str


def input_fingerprint(spark: SparkSession, root: str, names, level: str) -> str:
    """A short hash of the input tables (paths, sizes, modification times) and settings."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [level, str(training.N_TRIALS), str(training.TRIAL_SEED), "v3"]
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(tables.table_path(root, name))
        fs = path.getFileSystem(conf)
        status = fs.getFileStatus(path)
        parts += [str(fs.makeQualified(path)), str(status.getModificationTime()),
                  str(fs.getContentSummary(path).getLength())]
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:20]


def _features(spark: SparkSession, root: str, level: str) -> tuple[DataFrame, str]:
    if level == "brand":
        return monthly.brand_monthly_features(spark, root), "brand"
    return monthly.monthly_features_frame(spark, root), "SkuName"


def stored_features(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The feature table that ``monthly_features`` keeps in ``store``, built now if there is none."""
    store = store or stable_dir(spark, "feature_tables", root)
    if snapshots.current(spark, f"{store}/monthly_features") is None:
        monthly.monthly_features(spark, root, store)
    return snapshots.read_snapshot(spark, f"{store}/monthly_features")


def fit_features(feats: DataFrame, key: str, folder: str) -> ModelRun:
    """Fit every series of a feature table; write the run's tables to ``folder``.

    The stages are counted by the job that writes the rows.
    """
    tables.require_columns(feats, [key, *monthly.FEATURE_TABLE_COLUMNS])
    counts = Observation()
    rows = write_parquet(training.training_rows(feats, key).observe(counts, *stage_counts()), f"{folder}/rows")
    write_parquet(feats.sparkSession.createDataFrame([counts.get]), f"{folder}/stage_counts")
    chosen = write_parquet(training.choose_trials(training.tune_trees(rows, key), key), f"{folder}/trials")
    fits = write_parquet(training.fit_series(rows, chosen, key), f"{folder}/fits")
    return ModelRun(key, rows, chosen, fits, folder)


def fit_run(spark: SparkSession, root: str, level: str = "product", folder: str | None = None) -> ModelRun:
    """Fit every series of the product or brand feature table."""
    return fit_features(*_features(spark, root, level), folder or run_dir(spark, f"model_run_{level}"))


def model_run(spark: SparkSession, root: str, level: str = "product") -> ModelRun:
    """A finished run over the same input to read from; fitted now if there is none."""
    names = ["po_lines", "holidays"] + (["sku_master"] if level == "brand" else [])
    base = f"{shared_dir(spark)}/ordercast/model_runs/{input_fingerprint(spark, root, names, level)}"
    marker = f"{base}/_COMPLETE"
    if not storage.exists(spark, marker):
        # Each attempt writes its own folder; the first finished attempt is published by
        # a create-only marker, so an interrupted attempt is never read or overwritten.
        attempt = fit_run(spark, root, level, f"{base}/{uuid.uuid4().hex}")
        register_run(spark, attempt, f"{attempt.folder}/registry")
        try:
            storage.write_text(spark, marker, attempt.folder)
        except Exception:
            if not storage.exists(spark, marker):
                raise
    folder = storage.read_text(spark, marker)
    read = spark.read.parquet
    return ModelRun("brand" if level == "brand" else "SkuName", read(f"{folder}/rows"),
                    read(f"{folder}/trials"), read(f"{folder}/fits"), folder)


def _fold_summary(run: ModelRun, prefix: str) -> DataFrame:
    mae, rmse = F.col(f"{prefix}_fold_mae"), F.col(f"{prefix}_fold_rmse")

    def mean(a):
        return F.aggregate(a, F.lit(0.0), lambda s, x: s + x) / F.size(a)

    return run.fits.filter(F.size(mae) > 0).select(
        "dataset", run.key, F.size(mae).cast("int").alias("n_folds"),
        mean(mae).alias("mae"), mean(rmse).alias("rmse"))


def scored_rows(run: ModelRun, trees: Column | None = None) -> DataFrame:
    """Each modelled series' own rows with additive, tree and blended predictions.

    The trees' are those noted while fitting, or the column ``trees``.
    """
    noted = F.element_at("tree_insample", F.col("position") + 1)
    joined = run.rows.join(run.fits, ["dataset", run.key], "inner")
    scored = joined.select(
        "dataset", run.key, "OrderDate", F.col("NoOfPItems").alias("actual"),
        training.additive_prediction("OrderDate").alias("additive"),
        (noted if trees is None else trees).alias("trees"))
    return blend(scored)


# -- jobs --------------------------------------------------------------------------------

def tune_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Seeded search of tree parameters per dataset and product, guided by earlier trials."""
    return model_run(spark, root).trials


def backtest_additive(spark: SparkSession, root: str) -> DataFrame:
    """Fold-mean errors of the refitted additive model per dataset and product."""
    return _fold_summary(model_run(spark, root), "add")


def backtest_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Fold-mean errors of the trees with each series' chosen parameters."""
    return _fold_summary(model_run(spark, root), "tree")


def backtest_ensemble(spark: SparkSession, root: str) -> DataFrame:
    """Fold-mean errors of the equal-weight blend, both models refitted per fold."""
    return _fold_summary(model_run(spark, root), "ens")


def fit_additive_models(spark: SparkSession, root: str) -> DataFrame:
    """Fitted additive models: scaling, changepoints and coefficients per series."""
    run = model_run(spark, root)
    return run.fits.select("dataset", run.key, "n_rows", "start_day", "span_days", "y_scale",
                           "changepoints", "coef")


def fit_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Fitted tree ensembles (flat node tables) with their chosen parameters."""
    run = model_run(spark, root)
    chosen = run.trials.filter("chosen").drop("chosen", "trial")
    return run.fits.select("dataset", run.key, "n_rows", "tree_base", "tree_lr", "tree_id",
                           "tree_feature", "tree_threshold", "tree_left", "tree_right",
                           "tree_value").join(chosen, ["dataset", run.key], "left")


def score_models(spark: SparkSession, root: str) -> DataFrame:
    """Additive, tree and blended predictions of the stored models on every modelled series' own rows."""
    run = model_run(spark, root)
    scores = training.score_series(run.rows, run.fits, run.key)
    rows = run.rows.join(scores, ["dataset", run.key, "position"])
    return scored_rows(replace(run, rows=rows), F.col("trees")).select(
        "dataset", run.key, "OrderDate", "actual", "additive", "trees", "yhat")


def stage_counts() -> list[Column]:
    """What training receives, splits off, trains and skips, as aggregates over a run's rows."""
    cleaned, first, enough = (F.col("dataset") == "cleaned", F.col("position") == 0,
                              F.col("n") >= training.MIN_SERIES_ROWS)
    return [F.count(F.lit(1)).alias("input_rows"), F.count_if(F.col("NoOfPItems").isNull()).alias("unfilled_targets"),
            F.count_if(cleaned).alias("cleaned_rows"), F.count_if(~cleaned).alias("outlier_rows"),
            F.count_if(first & cleaned & enough).alias("cleaned_trained"),
            F.count_if(first & cleaned & ~enough).alias("cleaned_skipped"),
            F.count_if(first & ~cleaned & enough).alias("outlier_trained"),
            F.count_if(first & ~cleaned & ~enough).alias("outlier_skipped")]


def training_stage_counts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The counts of a training run over the product feature table, without the fits."""
    feats, key = _features(spark, root, "product")
    out_dir = out_dir or run_dir(spark, "training_stage_counts")
    return write_parquet(training.training_rows(feats, key).agg(*stage_counts()), f"{out_dir}/stage_counts")


def series_results(run: ModelRun) -> DataFrame:
    """Status and in-sample error of the blend per dataset and series."""
    errors = scored_rows(run).groupBy("dataset", run.key).agg(
        F.avg(F.abs(F.col("actual") - F.col("yhat"))).alias("mae"),
        F.sqrt(F.avg((F.col("actual") - F.col("yhat")) ** 2)).alias("rmse"))
    present = run.rows.groupBy("dataset", run.key).agg(F.max("n").alias("n"))
    return present.join(errors, ["dataset", run.key], "left").select(
        "dataset", run.key,
        F.when((F.col("n") >= training.MIN_SERIES_ROWS) & F.col("mae").isNotNull(), F.lit("ok"))
        .otherwise(F.lit("skipped")).alias("status"),
        "mae", "rmse")


def _train(spark: SparkSession, feats: DataFrame, key: str, store: str) -> DataFrame:
    """Fit, then add the models and metrics to the registry and metrics log in ``store``."""
    run = fit_features(feats, key, run_dir(spark, "model_run"))
    write_parquet(run.rows.select(run.key, *monthly.FEATURE_TABLE_COLUMNS, "dataset"),
                  f"{run.folder}/datasets", partition_by=["dataset"])
    result = write_parquet(series_results(run), f"{run.folder}/result")
    register_run(spark, run, f"{store}/registry")
    MetricsLog(spark, f"{store}/metrics").append(long_metrics(run, result, run.folder.rsplit("/", 1)[-1]))
    return result


def fitted_models(run: ModelRun) -> DataFrame:
    """The run's models as the registry takes them, with their mean fold errors."""
    models = []
    for prefix, kind in (("add", "additive"), ("tree", "trees")):
        fitted = run.fits.select("dataset", run.key).join(_fold_summary(run, prefix), ["dataset", run.key], "left")
        models.append(fitted.select(F.col(run.key).alias("series"), "dataset",
                                    F.lit(MODEL_TYPES[kind]).alias("model_type"), "mae", "rmse",
                                    F.lit(f"{run.folder}/fits").alias("model_path")))
    return models[0].unionByName(models[1])


def register_run(spark: SparkSession, run: ModelRun, path: str) -> DataFrame:
    """Add the run's models to the registry at ``path``; return the rows added."""
    return registry.ModelRegistry(spark, path).register(fitted_models(run), dt.datetime.now().replace(microsecond=0))


def registered_fits(spark: SparkSession, path: str, names: DataFrame, key: str) -> DataFrame:
    """The fitted models that the registry at ``path`` holds by the ``model_name`` and ``version`` of ``names``."""
    entries = registry.ModelRegistry(spark, path).read().join(names, ["model_name", "version"], "left_semi")
    runs = [r.model_path for r in entries.select("model_path").distinct().collect()]
    return spark.read.parquet(*runs).join(
        entries.select("dataset", F.col("series").alias(key)), ["dataset", key], "left_semi")


def load_model(spark: SparkSession, store: str, key: str, name: str, version: int | None = None) -> DataFrame:
    """The fitted model of a registered name, as a row of its run's fits; ``key`` is the series column."""
    entry = registry.ModelRegistry(spark, f"{store}/registry").find(name, version)
    return spark.read.parquet(entry["model_path"]).where(
        (F.col(key) == entry["series"]) & (F.col("dataset") == entry["dataset"]))


def long_metrics(run: ModelRun, result: DataFrame, run_id: str) -> DataFrame:
    """Metrics in long form per dataset, series, model and metric (skipped series included)."""
    ens = result.select("dataset", run.key, F.lit("ensemble").alias("model"), "status",
                        "mae", "rmse")
    parts = [ens]
    for prefix, kind in (("add", "additive"), ("tree", "trees")):
        s = _fold_summary(run, prefix)
        parts.append(s.select("dataset", run.key, F.lit(MODEL_TYPES[kind]).alias("model"),
                              F.lit("ok").alias("status"), "mae", "rmse"))
    wide = parts[0]
    for p in parts[1:]:
        wide = wide.unionByName(p)
    long = wide.unpivot(["dataset", run.key, "model", "status"], ["mae", "rmse"], "metric", "value")
    return long.select(F.lit(run_id).alias("run_id"), "dataset", run.key, "model", "metric",
                       "value", "status")


def train_forecasters(spark: SparkSession, root: str, store: str | None = None,
                      feature_store: str | None = None) -> DataFrame:
    """Train, blend and score per-product forecasters on the cleaned and outlier sets.

    Reads the monthly feature table of ``feature_store`` and fails if it lacks a column.
    Every call fits anew and adds a version of each model to the registry of ``store``.
    """
    feats = stored_features(spark, root, feature_store)
    return _train(spark, feats, "SkuName", store or stable_dir(spark, "training_product", root))


def train_forecasters_brand(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The same training at brand level, on features computed for the purpose."""
    return _train(spark, *_features(spark, root, "brand"), store or stable_dir(spark, "training_brand", root))


def run_metrics_log(spark: SparkSession, root: str, run_id: str | None = None,
                    log_dir: str | None = None) -> DataFrame:
    """Append one run's ensemble metrics in long form to the lasting metrics table.

    Without a ``run_id`` every call gets a new one, so no earlier run is changed.
    """
    run_id = run_id or f"run-{uuid.uuid4().hex}"
    run = model_run(spark, root)
    log = MetricsLog(spark, log_dir or stable_dir(spark, "metrics_log", root))
    log.append(long_metrics(run, series_results(run), run_id).filter(F.col("model") == "ensemble"))
    return log.read().filter(F.col("run_id") == run_id)


def _future(run: ModelRun) -> DataFrame:
    """Cleaned-set models with the three month ends after each series' last month."""
    last = run.rows.groupBy(run.key).agg(F.max("OrderDate").alias("_last"))
    fits = run.fits.filter(F.col("dataset") == "cleaned")
    steps = fits.join(last, run.key).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(3))))
    return steps.select(run.key, "step", F.last_day(F.add_months("_last", F.col("step"))).alias("ds"),
                        "start_day", "span_days", "y_scale", "changepoints", "coef") \
        .select(run.key, "step", "ds", training.additive_prediction("ds").alias("additive"))


def _latest_rows(run: ModelRun, n: int) -> DataFrame:
    """Each series' last ``n`` feature rows, numbered back from the latest in ``_r``."""
    latest = Window.partitionBy(run.key).orderBy(F.col("OrderDate").desc())
    return run.rows.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") <= n)


def _rows_to_score(run: ModelRun) -> DataFrame:
    """The feature rows that the trees score for the next three months, numbered by ``step``."""
    step = F.least(F.lit(3), F.max("_r").over(Window.partitionBy(run.key))) + 1 - F.col("_r")
    return _latest_rows(run, 3).withColumn("step", step)


def ensemble_forecast(run: ModelRun) -> DataFrame:
    """Next three month ends: additive forecast blended with tree scores of the last rows."""
    scores = training.score_rows(_rows_to_score(run), run.fits.where("dataset = 'cleaned'"), [run.key])
    forecast = _future(run).join(scores.select(run.key, "step", "trees"), [run.key, "step"], "left")
    return blend(forecast).select(run.key, "step", "ds", "additive", "trees", "yhat")


def forecast_ensemble(spark: SparkSession, root: str) -> DataFrame:
    """The blended forecast of the next three month ends per product."""
    return ensemble_forecast(model_run(spark, root))


def explain_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """What every feature adds to the trees' part of ``forecast_ensemble``, by the registered models."""
    run = model_run(spark, root)
    path = f"{run.folder}/registry"
    trees = registry.ModelRegistry(spark, path).read().where(
        (F.col("model_type") == MODEL_TYPES["trees"]) & (F.col("dataset") == "cleaned"))
    return explain_scores(registered_fits(spark, path, trees, run.key), run.rows.where("dataset = 'cleaned'"),
                          _rows_to_score(run), run.key)


def recursive_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Three-step forecast feeding the blend's own forecasts back as lags and rolling inputs."""
    run = model_run(spark, root)
    future = _future(run)
    last2 = _latest_rows(run, 2).groupBy(run.key).agg(
        F.max(F.when(F.col("_r") == 1, F.col("NoOfPItems"))).alias("v1"),
        F.max(F.when(F.col("_r") == 2, F.col("NoOfPItems"))).alias("v2"))
    hol = (holiday_dates(tables.load_table(spark, root, "holidays"))
                             .select(F.col("date").alias("ds"), F.lit(1).alias("_h")))
    future = future.join(hol, "ds", "left").withColumn("hol", F.coalesce("_h", F.lit(0)))
    wide = future.groupBy(run.key).pivot("step", [1, 2, 3]).agg(
        F.first("ds").alias("ds"), F.first("hol").alias("hol"), F.first("additive").alias("add"))
    wide = wide.select(run.key, *[F.col(f"{k}_{c}").alias(f"{c}_{k}") for k in (1, 2, 3)
                                  for c in ("ds", "hol", "add")])
    trees = run.fits.filter(F.col("dataset") == "cleaned").select(run.key, *training.TREE_FIELDS)
    models = trees.join(wide, run.key).join(last2, run.key)
    return training.recursive_forecast(models, run.key)
