"""Additive forecaster: piecewise-linear trend with changepoints plus yearly seasonality.

Follows Taylor and Letham, "Forecasting at Scale" (2018): the target is
scaled by its largest absolute value and time to [0, 1] over the training
span; changepoints sit at evenly spaced rows of the first 80% of the
history; yearly seasonality is a Fourier series of order 10 with period
365.25 days.  Slope changes get a Laplace(0, 0.05) prior and seasonal
coefficients a Normal(0, 10) prior; the MAP estimate is found by
iteratively reweighted ridge regression.  There is no weekly or daily term.

Fitting is an executor-side numpy kernel (a few small linear solves per
series); prediction is a Spark column expression over the stored
coefficients, so scoring runs in the JVM without Python.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

FOURIER_ORDER = 10
YEAR_DAYS = 365.25
CHANGEPOINT_RANGE = 0.8
SLOPE_CHANGE_SCALE = 0.05
SEASONALITY_SCALE = 10.0
TREND_SCALE = 5.0
MAX_CHANGEPOINTS = 25


def n_changepoints(series_length: int) -> int:
    return min(MAX_CHANGEPOINTS, series_length // 2)


def design(days: np.ndarray, t: np.ndarray, cps: np.ndarray) -> np.ndarray:
    cols = [np.ones_like(t), t]
    cols += [np.maximum(t - s, 0.0) for s in cps]
    for k in range(1, FOURIER_ORDER + 1):
        ang = 2.0 * math.pi * k * days / YEAR_DAYS
        cols += [np.cos(ang), np.sin(ang)]
    return np.column_stack(cols)


def fit(days: np.ndarray, y: np.ndarray, changepoints: int, iterations: int = 25) -> dict:
    """Fit one series; ``days`` are days since 1970-01-01 in time order."""
    days = np.asarray(days, dtype=float)
    y = np.asarray(y, dtype=float)
    start = float(days.min())
    span = max(float(days.max() - start), 1.0)
    t = (days - start) / span
    scale = float(np.abs(y).max()) or 1.0
    ys = y / scale
    hist = int(math.floor(len(t) * CHANGEPOINT_RANGE))
    c = min(changepoints, hist - 1) if hist > 1 else 0
    cps = np.sort(t)[np.round(np.linspace(0, hist - 1, c + 1)).astype(int)[1:]] if c > 0 else \
        np.zeros(0)
    X = design(days, t, cps)
    n_delta = len(cps)
    prior = np.r_[np.full(2, 1.0 / TREND_SCALE ** 2), np.zeros(n_delta),
                  np.full(2 * FOURIER_ORDER, 1.0 / SEASONALITY_SCALE ** 2)]
    delta_idx = np.arange(2, 2 + n_delta)
    coef = np.zeros(X.shape[1])
    sigma2 = max(float(np.var(ys)), 1e-4)
    xtx = X.T @ X
    xty = X.T @ ys
    for _ in range(iterations):
        lam = prior.copy()
        lam[delta_idx] = 1.0 / (SLOPE_CHANGE_SCALE * np.maximum(np.abs(coef[delta_idx]), 1e-6))
        coef = np.linalg.solve(xtx + sigma2 * np.diag(lam) + 1e-10 * np.eye(len(lam)), xty)
        sigma2 = max(float(np.mean((ys - X @ coef) ** 2)), 1e-6)
    return {"start_day": start, "span_days": span, "y_scale": scale,
            "changepoints": cps.tolist(), "coef": coef.tolist()}


def predict(model: dict, days: np.ndarray) -> np.ndarray:
    days = np.asarray(days, dtype=float)
    t = (days - model["start_day"]) / model["span_days"]
    X = design(days, t, np.asarray(model["changepoints"], dtype=float))
    return (X @ np.asarray(model["coef"])) * model["y_scale"]


def predict_expr(date_col: Column, start_day: Column, span_days: Column, y_scale: Column,
                 changepoints: Column, coef: Column) -> Column:
    """The additive model's prediction at ``date_col`` as a JVM expression."""
    days = F.datediff(date_col, F.lit("1970-01-01").cast("date")).cast("double")
    t = (days - start_day) / span_days
    n_cp = F.size(changepoints)
    deltas = F.slice(coef, 3, n_cp)
    hinge = F.aggregate(F.zip_with(changepoints, deltas, lambda s, d: d * F.greatest(t - s, F.lit(0.0))),
                        F.lit(0.0), lambda acc, x: acc + x)
    trend = F.element_at(coef, 1) + F.element_at(coef, 2) * t + hinge

    def season(acc, k):
        ang = F.lit(2.0 * math.pi) * k * days / F.lit(YEAR_DAYS)
        base = n_cp + 1 + 2 * k
        return acc + F.element_at(coef, base) * F.cos(ang) + F.element_at(coef, base + 1) * F.sin(ang)

    seasonal = F.aggregate(F.sequence(F.lit(1), F.lit(FOURIER_ORDER)), F.lit(0.0), season)
    return (trend + seasonal) * y_scale
