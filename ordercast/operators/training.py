"""Per-series model training as grouped Spark jobs.

Every (dataset, series) group is one task-sized unit: a series holds one row
per month, so a group is bounded by its calendar span whatever the volume of
order lines behind it.  The input is repartitioned explicitly by the group
key so adaptive execution cannot merge these small but CPU-heavy groups
into a few tasks.

Two passes run Python kernels (numpy) on executors, several series at a time:

1. ``tune_trees``: 20 seeded trials x valid folds of boosted trees per
   series, the later ones near what did well before, returning one row per
   trial with its mean test MAE.  Spark picks each series' best trial.
2. ``fit_series``: with the chosen tree parameters, refits both models on
   each fold (fold errors for the additive model, the trees and their
   equal-weight blend) and on all rows (the stored models).

Fold boundaries are computed by Spark (``splits.fold_bounds``) and shipped
with the rows; scoring of additive models is a JVM expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordercast.operators import additive, boosting
from ordercast.operators.features import impute_target
from ordercast.operators.outliers import split_outliers
from ordercast.operators.splits import fold_bounds
from ordercast.session import ship_package

TREE_FEATURES = ("Month", "Year", "Quarter", "IsHoliday", "Lag1", "Lag2", "RollingMean",
                 "RollingStd")
N_TRIALS = 20
#: Trials drawn at random before errors guide the others, and how many of those are tried together.
RANDOM_TRIALS, TOGETHER = 10, 5
TRIAL_SEED = 42
#: Deepest tree that a trial may ask for.
MAX_DEPTH = 10
MIN_TRAIN_ROWS = 2
MIN_SERIES_ROWS = 4
N_FOLDS = 3
TEST_SHARE = 0.2
#: Series whose trees a task grows together; with more of them the arrays outgrow a core's cache.
SERIES_TOGETHER = 24


#: Least and most of the trees' number, learning rate, depth and minimum child weight.
LOWEST, HIGHEST = np.array([50, 0.01, 3, 1]), np.array([200, 0.3, MAX_DEPTH, 10])


def parameters(places: np.ndarray) -> np.ndarray:
    """Tree parameters from places between 0 and 1; the learning rate is drawn by its logarithm."""
    found = LOWEST + np.floor(places * (HIGHEST - LOWEST + 1))
    found[:, 1] = LOWEST[1] * (HIGHEST[1] / LOWEST[1]) ** places[:, 1]
    return found


def suggest(places: np.ndarray, errors: np.ndarray, count: int, rng: np.random.Generator) -> np.ndarray:
    """The next trials, where good ones so far lie more densely than the others.

    Tree-structured Parzen estimation (Bergstra et al. 2011): each half is a mixture of bells
    around its trials and a flat part; of many draws from the good half's, those with the
    highest ratio of the two densities are tried.
    """
    order = np.argsort(errors, kind="stable")
    good, others = np.split(places[order], [max(2, len(order) // 4)])

    def density(at: np.ndarray, centres: np.ndarray, width: float) -> np.ndarray:
        bells = np.exp(-0.5 * ((at[:, None] - centres) / width) ** 2) / (width * math.sqrt(2 * math.pi))
        return np.log((bells.sum(axis=1) + 1) / (len(centres) + 1)).sum(axis=1)

    width = 0.2
    drawn = good[rng.integers(len(good), size=64)] + rng.normal(scale=width, size=(64, places.shape[1]))
    drawn = np.abs(drawn) % 2
    drawn = np.clip(np.where(drawn > 1, 2 - drawn, drawn), 0, 1 - 1e-9)
    ratio = density(drawn, good, width) - density(drawn, others, width)
    return drawn[np.argsort(-ratio, kind="stable")[:count]]


def training_rows(feats: DataFrame, key: str) -> DataFrame:
    """Impute, split into cleaned/outliers, and number each dataset-series' rows.

    Adds ``dataset``, ``position`` (0-based in date order), ``n`` and the
    fold bounds ``fold_lo`` / ``fold_hi``.
    """
    imputed = impute_target(feats, [key], "OrderDate", "NoOfPItems")
    split = split_outliers(imputed, [key], "NoOfPItems")
    w = Window.partitionBy("dataset", key).orderBy("OrderDate")
    n = F.count(F.lit(1)).over(Window.partitionBy("dataset", key))
    rows = split.withColumn("position", (F.row_number().over(w) - 1).cast("int")) \
        .withColumn("n", n.cast("int"))
    lo, hi = fold_bounds(F.col("n"), N_FOLDS, TEST_SHARE)
    return rows.withColumn("fold_lo", lo).withColumn("fold_hi", hi)


def _spread(df: DataFrame, keys) -> DataFrame:
    parts = max(df.sparkSession.sparkContext.defaultParallelism * 4, 8)
    return df.repartition(parts, *keys)


def _valid_folds(n: int, lo, hi):
    if n <= N_FOLDS:
        return []
    return [(f, int(lo[f]), int(hi[f])) for f in range(N_FOLDS) if lo[f] >= MIN_TRAIN_ROWS]


def _fit_together(rows: DataFrame, key: str, columns, constants, fit: Callable[[pd.DataFrame], pd.DataFrame],
                  schema: str) -> DataFrame:
    """Call ``fit`` with ``SERIES_TOGETHER`` (dataset, series) at a time, a row each.

    The ``columns`` are arrays there, in the order of ``position``; ``constants`` have one value per series.
    """
    listed = F.array_sort(F.collect_list(F.struct("position", *columns))).alias("_rows")
    whole = _spread(rows, ["dataset", key]).groupBy("dataset", key).agg(
        listed, *[F.first(c).alias(c) for c in constants])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), SERIES_TOGETHER):
                yield fit(frame.iloc[start:start + SERIES_TOGETHER])

    ship_package(rows.sparkSession)
    return whole.select("dataset", key, *constants, *[F.col(f"_rows.{c}").alias(c) for c in columns]).mapInPandas(
        run, schema)


@dataclass
class Series:
    """One series as arrays, with its valid folds (number, first and last test row)."""

    row: pd.Series
    x: np.ndarray
    y: np.ndarray
    folds: list[tuple[int, int, int]]


def _series(frame: pd.DataFrame) -> list[Series]:
    """The series of a frame that have a valid fold."""
    found = []
    for _, row in frame.iterrows():
        y = np.asarray(row["NoOfPItems"], dtype=float)
        folds = _valid_folds(len(y), row["fold_lo"], row["fold_hi"])
        if folds:
            found.append(Series(row, np.column_stack([row[c] for c in TREE_FEATURES]).astype(float), y, folds))
    return found


def _boost(series: list[Series], fits: list[tuple], keep_trees: bool = False):
    """Grow trees for all ``fits``: the series' place, its number of training rows and the four parameters."""
    own, trained, *params = (np.array(c) for c in zip(*fits))
    sizes = np.array([len(s.y) for s in series])
    x, y = np.zeros((len(series), sizes.max(), len(TREE_FEATURES))), np.zeros((len(series), sizes.max()))
    for i, s in enumerate(series):
        x[i, :len(s.y)], y[i, :len(s.y)] = s.x, s.y
    return boosting.boost(x[own], y[own], np.arange(sizes.max()) < trained[:, None], *params, keep_trees=keep_trees,
                          lengths=sizes[own])


#: The columns that hold a series' chosen tree parameters.
PARAMETERS = ("n_estimators", "learning_rate", "max_depth", "min_child_weight")


TUNE_SCHEMA = ("dataset string, {key} string, trial int, n_estimators int, learning_rate double, max_depth int, "
               "min_child_weight double, mean_fold_mae double")


def tune_trees(rows: DataFrame, key: str, n_trials: int = N_TRIALS, random_trials: int = RANDOM_TRIALS) -> DataFrame:
    """Every trial's parameters and mean fold MAE for every (dataset, series) with enough rows.

    The first ``random_trials`` are drawn alike for all series, the others per series by what
    its earlier trials have shown.  Series without a valid fold return no row.
    """
    names = [part.split()[0] for part in TUNE_SCHEMA.format(key=key).split(", ")]

    def tune(frame: pd.DataFrame) -> pd.DataFrame:
        series = _series(frame)
        draws = [np.random.default_rng(TRIAL_SEED) for _ in series]
        places, errors = [np.empty((0, 4)) for _ in series], [np.empty(0) for _ in series]
        tried = 0
        while series and tried < n_trials:
            count = min(TOGETHER if tried else random_trials, n_trials - tried)
            new = [suggest(places[i], errors[i], count, draws[i]) if tried else draws[i].random((count, 4))
                   for i in range(len(series))]
            fits = [(i, lo, *p) for i, s in enumerate(series) for p in parameters(new[i]) for _, lo, _ in s.folds]
            predicted = iter(_boost(series, fits))
            for i, s in enumerate(series):
                off = [[np.mean(np.abs(s.y[lo:hi] - next(predicted)[lo:hi])) for _, lo, hi in s.folds] for _ in new[i]]
                places[i], errors[i] = np.concatenate([places[i], new[i]]), np.concatenate([errors[i], np.mean(off, axis=1)])
            tried += count
        return pd.DataFrame([(s.row["dataset"], s.row[key], trial, int(p[0]), p[1], int(p[2]), p[3], error)
                             for s, tries, off in zip(series, places, errors)
                             for trial, (p, error) in enumerate(zip(parameters(tries), off))], columns=names)

    return _fit_together(rows.filter(F.col("n") >= MIN_SERIES_ROWS), key, ["NoOfPItems", *TREE_FEATURES],
                         ["fold_lo", "fold_hi"], tune, TUNE_SCHEMA.format(key=key))


def choose_trials(trials: DataFrame, key: str) -> DataFrame:
    """Mark the best trial of each series as ``chosen``; the earlier one on ties."""
    w = Window.partitionBy("dataset", key).orderBy("mean_fold_mae", "trial")
    return trials.withColumn("chosen", F.row_number().over(w) == 1)


FIT_FIELDS = [
    ("n_rows", "int"), ("add_fold_mae", "array<double>"), ("add_fold_rmse", "array<double>"),
    ("tree_fold_mae", "array<double>"), ("tree_fold_rmse", "array<double>"),
    ("ens_fold_mae", "array<double>"), ("ens_fold_rmse", "array<double>"),
    ("start_day", "double"), ("span_days", "double"), ("y_scale", "double"),
    ("changepoints", "array<double>"), ("coef", "array<double>"),
    ("tree_base", "double"), ("tree_lr", "double"), ("tree_id", "array<int>"),
    ("tree_feature", "array<int>"), ("tree_threshold", "array<double>"),
    ("tree_left", "array<int>"), ("tree_right", "array<int>"), ("tree_value", "array<double>"),
    ("tree_insample", "array<double>"),
]


def _errors(actual, pred):
    e = actual - pred
    return float(np.mean(np.abs(e))), float(np.sqrt(np.mean(e * e)))


def fit_series(rows: DataFrame, chosen: DataFrame, key: str) -> DataFrame:
    """Fold errors and final models for every (dataset, series) with enough rows."""
    best = chosen.filter("chosen").select("dataset", key, *PARAMETERS)
    eligible = rows.filter(F.col("n") >= MIN_SERIES_ROWS).join(best, ["dataset", key], "inner")
    schema = f"dataset string, {key} string, " + ", ".join(f"{n} {t}" for n, t in FIT_FIELDS)
    names = ["dataset", key] + [n for n, _ in FIT_FIELDS]

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        series, out = _series(frame), []
        if not series:
            return pd.DataFrame(columns=names)
        params = [[s.row[c] for c in PARAMETERS] for s in series]
        by_fold = iter(_boost(series, [(i, lo, *params[i]) for i, s in enumerate(series) for _, lo, _ in s.folds]))
        whole = _boost(series, [(i, len(s.y), *params[i]) for i, s in enumerate(series)], keep_trees=True)
        for s, insample, tr in zip(series, *whole):
            days, y, n = np.asarray(s.row["day"]), s.y, len(s.y)
            n_cp = additive.n_changepoints(n)
            errors = []
            for _, lo, hi in s.folds:
                a = additive.predict(additive.fit(days[:lo], y[:lo], n_cp), days[lo:hi])
                tp = next(by_fold)[lo:hi]
                errors.append([e for pred in (a, tp, 0.5 * tp + 0.5 * a) for e in _errors(y[lo:hi], pred)])
            model = additive.fit(days, y, n_cp)
            out.append([s.row["dataset"], s.row[key], n, *map(list, zip(*errors)),
                        model["start_day"], model["span_days"], model["y_scale"], model["changepoints"],
                        model["coef"], tr.base, tr.learning_rate, tr.tree.tolist(), tr.feature.tolist(),
                        tr.threshold.tolist(), tr.left.tolist(), tr.right.tolist(), tr.value.tolist(),
                        insample[:n].tolist()])
        return pd.DataFrame(out, columns=names)

    return _fit_together(_with_day(eligible), key, ["day", "NoOfPItems", *TREE_FEATURES],
                         ["fold_lo", "fold_hi", *PARAMETERS], fit, schema)


def _with_day(rows: DataFrame) -> DataFrame:
    """Add ``day``, the days from 1970 to the row's date."""
    return rows.withColumn("day", F.datediff("OrderDate", F.lit("1970-01-01").cast("date")))


def additive_prediction(date_col: str = "OrderDate"):
    return additive.predict_expr(F.col(date_col), F.col("start_day"), F.col("span_days"),
                                 F.col("y_scale"), F.col("changepoints"), F.col("coef"))


def trees_from_row(r) -> boosting.Trees:
    return boosting.Trees(float(r["tree_base"]), float(r["tree_lr"]),
                          np.asarray(r["tree_id"], dtype=int),
                          np.asarray(r["tree_feature"], dtype=int),
                          np.asarray(r["tree_threshold"], dtype=float),
                          np.asarray(r["tree_left"], dtype=int),
                          np.asarray(r["tree_right"], dtype=int),
                          np.asarray(r["tree_value"], dtype=float))


#: The columns of a fit that hold its trees.
TREE_FIELDS = [name for name, _ in FIT_FIELDS if name.startswith("tree_") and name not in (
    "tree_fold_mae", "tree_fold_rmse", "tree_insample")]


def tree_prediction() -> Column:
    """The score of a fit's stored trees for the feature columns beside them, without leaving the JVM.

    Every tree is walked from its first node to a leaf; the result equals ``Trees.predict``.
    """
    inputs = F.array(*[F.col(c).cast("double") for c in TREE_FEATURES])
    tree, feature, threshold, left, right, value = (
        F.col(f"tree_{name}") for name in ("id", "feature", "threshold", "left", "right", "value"))

    def step(node: Column, _: Column) -> Column:
        split = F.get(feature, node)
        return F.when(split < 0, node).when(F.get(inputs, split) < F.get(threshold, node), F.get(left, node)).otherwise(
            F.get(right, node))

    roots = F.filter(F.sequence(F.lit(0), F.size(tree) - 1), lambda i: (i == 0) | (F.get(tree, i) != F.get(tree, i - 1)))
    levels = F.sequence(F.lit(1), F.lit(MAX_DEPTH))
    scores = F.aggregate(roots, F.col("tree_base"),
                         lambda total, root: total + F.get(value, F.aggregate(levels, root, step)))
    return F.when(F.size(tree) > 0, scores).otherwise(F.col("tree_base"))


def score_rows(features: DataFrame, fits: DataFrame, keys) -> DataFrame:
    """Add the score ``trees`` of each row's own fitted model to any feature rows; null without a model."""
    models = fits.select(*keys, *TREE_FIELDS)
    return features.join(models, list(keys), "left").withColumn("trees", tree_prediction()).drop(*TREE_FIELDS)


def score_series(rows: DataFrame, fits: DataFrame, key: str) -> DataFrame:
    """The score ``trees`` of every training row by its series' stored trees, by ``dataset``, series and ``position``.

    A series' rows go through its trees together, so the trees are read once and not for every row.
    """
    names = ["dataset", key, "position", "trees"]
    listed = F.array_sort(F.collect_list(F.struct("position", *TREE_FEATURES))).alias("_rows")
    whole = _spread(rows, ["dataset", key]).groupBy("dataset", key).agg(listed).join(
        fits.select("dataset", key, *TREE_FIELDS), ["dataset", key])

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [trees_from_row(row).predict(np.column_stack([row[c] for c in TREE_FEATURES]))
                     for _, row in frame.iterrows()]
            yield frame[names[:3]].assign(trees=found)

    ship_package(rows.sparkSession)
    columns = [F.col(f"_rows.{c}").alias(c) for c in ("position", *TREE_FEATURES)]
    scored = whole.select("dataset", key, *columns, *TREE_FIELDS).mapInPandas(
        score, f"dataset string, {key} string, position array<int>, trees array<double>")
    return scored.select("dataset", key, F.inline(F.arrays_zip("position", "trees")))


def next_inputs(calendar, prev1: float, prev2: float) -> np.ndarray:
    """The trees' inputs for a month still to come: its calendar and the two values before it."""
    window = np.array([prev2, prev1, prev1])
    return np.array([[*calendar, prev1, prev2, window.mean(), window.std(ddof=1)]])


def compare_forecasters(rows: DataFrame, trials: DataFrame, key: str, weights=(0.7, 0.3)) -> DataFrame:
    """Mean fold errors per series of four forecasters that know a fold's training rows only.

    ``naive`` repeats the last training value, ``trees`` read their own forecasts as lags,
    and ``ensemble`` weighs trees and the additive model.  ``rows`` hold one dataset.
    """
    best = trials.where("chosen").select("dataset", key, *PARAMETERS)
    eligible = rows.where(F.col("n") >= MIN_SERIES_ROWS).join(best, ["dataset", key])
    names = [key, "n_folds", "naive_mae", "additive_mae", "trees_mae", "ensemble_mae"]

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        series, out = _series(frame), []
        if not series:
            return pd.DataFrame(columns=names)
        fits = [(i, lo, *[s.row[c] for c in PARAMETERS]) for i, s in enumerate(series) for _, lo, _ in s.folds]
        fitted = iter(_boost(series, fits, keep_trees=True)[1])
        for s in series:
            days, y, errors = np.asarray(s.row["day"]), s.y, []
            for _, lo, hi in s.folds:
                trees = next(fitted)
                flat = np.full(hi - lo, y[lo - 1])
                additive_part = additive.predict(
                    additive.fit(days[:lo], y[:lo], additive.n_changepoints(len(y))), days[lo:hi])
                known = [y[lo - 2], y[lo - 1]]
                for calendar in s.x[lo:hi, :4]:
                    known.append(float(trees.predict(next_inputs(calendar, known[-1], known[-2]))[0]))
                tree_part = np.array(known[2:])
                blended = weights[0] * tree_part + weights[1] * additive_part
                errors.append([_errors(y[lo:hi], p)[0] for p in (flat, additive_part, tree_part, blended)])
            out.append([s.row[key], len(s.folds), *np.mean(errors, axis=0)])
        return pd.DataFrame(out, columns=names)

    return _fit_together(_with_day(eligible), key, ["day", "NoOfPItems", *TREE_FEATURES],
                         ["fold_lo", "fold_hi", *PARAMETERS], compare,
                         f"{key} string, n_folds int, " + ", ".join(f"{c} double" for c in names[2:]))


RECURSIVE_SCHEMA = "{key} string, step int, ds date, Month int, Year int, Quarter int, yhat double"


def recursive_forecast(models: DataFrame, key: str, weights=(0.7, 0.3)) -> DataFrame:
    """Three-step forecast where the trees see their own earlier forecasts as inputs.

    ``models`` holds one row per series: the tree arrays, the last two actual
    values (``v1`` latest, ``v2`` before it) and, per step, the month end
    ``ds_k``, its holiday flag ``hol_k`` and the additive forecast ``add_k``.
    Each row is a whole series, so this is a per-row map with no grouping.
    """
    w_tree, w_add = weights

    def run(batches):
        for pdf in batches:
            out = []
            for _, r in pdf.iterrows():
                trees = trees_from_row(r)
                prev2, prev1 = float(r["v2"]), float(r["v1"])
                for k in (1, 2, 3):
                    ds = r[f"ds_{k}"]
                    calendar = (ds.month, ds.year, (ds.month - 1) // 3 + 1, r[f"hol_{k}"])
                    tp = float(trees.predict(next_inputs(calendar, prev1, prev2))[0])
                    ap = r[f"add_{k}"]
                    yhat = tp if ap is None or pd.isna(ap) else w_tree * tp + w_add * float(ap)
                    out.append((r[key], k, ds, ds.month, ds.year, (ds.month - 1) // 3 + 1, yhat))
                    prev2, prev1 = prev1, yhat
            yield pd.DataFrame(out, columns=[key, "step", "ds", "Month", "Year", "Quarter", "yhat"])

    ship_package(models.sparkSession)
    return models.mapInPandas(run, RECURSIVE_SCHEMA.format(key=key))

