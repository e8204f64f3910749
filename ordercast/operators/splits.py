"""Training/holdout splits, backtest folds, sliding windows and category codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordercast.session import materialize

HISTORY_DAYS = 30
HORIZON_DAYS = 14


# -- global forecaster: holdout and windows -----------------------------------------------

def keep_min_days(panel: DataFrame, key: str, min_days: int = HISTORY_DAYS + HORIZON_DAYS
                  ) -> DataFrame:
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    return panel.withColumn("_n", n).filter(F.col("_n") >= min_days).drop("_n")


def holdout_split(panel: DataFrame, key: str, date_col: str = "order_date",
                  horizon: int = HORIZON_DAYS, min_days: int = HISTORY_DAYS + HORIZON_DAYS
                  ) -> DataFrame:
    """Kept series' rows with ``training`` = date <= (latest kept date - horizon).

    The cutoff is one global value from a one-row aggregate, broadcast to
    every task.
    """
    kept = keep_min_days(panel, key, min_days)
    cutoff = F.broadcast(kept.agg(F.date_sub(F.max(date_col), horizon).alias("_cutoff")))
    return (kept.crossJoin(cutoff)
            .withColumn("training", F.col(date_col) <= F.col("_cutoff")).drop("_cutoff"))


def row_numbers(df: DataFrame, order_cols, name: str) -> DataFrame:
    """Number rows 1, 2, ... in the order of ``order_cols``, ties in any order.

    Avoids one global window (a single task).  Rows are range-partitioned and
    sorted, and each gets its partition and its position there.  That result is
    checkpointed before the partitions are counted: planned again, the same rows
    could be cut at other bounds.  The offsets, one row per partition, are
    broadcast back.
    """
    columns = df.columns
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    placed = materialize(ordered.select(
        "*", F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_pos")))
    sizes = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return placed.join(F.broadcast(offsets), "_pid").select(
        *columns, (F.col("_offset") + F.col("_pos") + 1).alias(name))


def dictionary_codes(values: DataFrame, value_col: str, column_name: str) -> DataFrame:
    """Number distinct non-null values 1, 2, ... in code-point order (see ``row_numbers``)."""
    distinct = values.select(F.col(value_col).alias("value")).filter(F.col("value").isNotNull()) \
        .distinct()
    coded = row_numbers(distinct, ["value"], "_code")
    return coded.select(F.lit(column_name).alias("column_name"), "value",
                        F.col("_code").cast("int").alias("code"))


def category_codes(split: DataFrame, columns=("product_id", "supplier")) -> DataFrame:
    """Codes for each column's values seen on training rows; 0 is kept for unseen/null."""
    train = split.filter(F.col("training"))
    out = None
    for c in columns:
        codes = dictionary_codes(train, c, c)
        out = codes if out is None else out.unionByName(codes)
    return out


def attach_code(df: DataFrame, codes: DataFrame, column_name: str, value_col: str,
                code_col: str) -> DataFrame:
    """Look up ``value_col`` in the dictionary; unseen or null values get code 0."""
    lookup = codes.filter(F.col("column_name") == column_name).select(
        F.col("value").alias("_v"), F.col("code").alias(code_col))
    joined = df.join(lookup, F.col(value_col) == F.col("_v"), "left")
    return joined.withColumn(code_col, F.coalesce(F.col(code_col), F.lit(0))).drop("_v")


def window_samples(split: DataFrame, key: str, date_col: str = "order_date",
                   target: str = "quantity", history: int = HISTORY_DAYS,
                   horizon: int = HORIZON_DAYS) -> DataFrame:
    """History/horizon samples from training rows, one per eligible origin day.

    An origin needs at least ``history // 2 - 1`` earlier training rows and a
    later one; its history is the origin and up to ``history - 1`` rows
    before it, its horizon up to ``horizon`` following training rows.
    """
    train = split.filter(F.col("training"))
    w = Window.partitionBy(key).orderBy(date_col)
    min_history = history // 2
    samples = (train
               .withColumn("_pos", F.row_number().over(w) - 1)
               .withColumn("history", F.collect_list(target).over(w.rowsBetween(1 - history, 0)))
               .withColumn("horizon", F.collect_list(target).over(w.rowsBetween(1, horizon))))
    samples = samples.filter((F.col("_pos") >= min_history - 1) & (F.size("horizon") >= 1))
    return samples.select(key, F.col(date_col).alias("origin_date"), "history", "horizon",
                          F.size("history").cast("int").alias("history_length"),
                          F.size("horizon").cast("int").alias("horizon_length"),
                          "supplier")


def last_windows(split: DataFrame, key: str, date_col: str = "order_date",
                 target: str = "quantity", history: int = HISTORY_DAYS,
                 horizon: int = HORIZON_DAYS, extra=("supplier",)) -> DataFrame:
    """One sample per series: horizon = its last ``horizon`` days, history the days before.

    Each series contributes at most ``history + horizon`` rows to the
    grouping, so no group grows with the data.
    """
    w = Window.partitionBy(key).orderBy(F.col(date_col).desc())
    tail = (split.withColumn("_r", F.row_number().over(w))
            .filter(F.col("_r") <= history + horizon))
    item = F.struct(F.col(date_col).alias("d"), F.col(target).alias("v"),
                    *[F.col(c).alias(c) for c in extra])
    grouped = tail.groupBy(key).agg(
        F.array_sort(F.collect_list(F.when(F.col("_r") <= horizon, item))).alias("_h"),
        F.array_sort(F.collect_list(F.when(F.col("_r") > horizon, item))).alias("_p"))
    origin = F.element_at("_p", -1)
    return grouped.select(
        key, origin["d"].alias("origin_date"),
        F.transform("_p", lambda x: x["v"]).alias("history"),
        F.transform("_h", lambda x: x["v"]).alias("horizon"),
        F.transform("_h", lambda x: x["d"]).alias("horizon_dates"),
        *[origin[c].alias(c) for c in extra])


def target_scales(split: DataFrame, key: str, target: str = "quantity") -> DataFrame:
    """Per series: training-row count, mean (centre) and sample deviation (scale)."""
    return (split.filter(F.col("training")).groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_train"), F.avg(target).alias("center"),
                 F.stddev_samp(target).alias("scale")))


def array_quantile(arr, q):
    """Linear-interpolated q-quantile of a numeric array column (nulls not expected)."""
    s = F.array_sort(arr)
    n = F.size(s)
    pos = (n - 1) * (q if not isinstance(q, (int, float)) else F.lit(float(q)))
    lo = F.floor(pos).cast("int")
    hi = F.ceil(pos).cast("int")
    a = F.element_at(s, lo + 1)
    b = F.element_at(s, hi + 1)
    return a + (pos - lo) * (b - a)


# -- per-series backtest folds ------------------------------------------------------------

def fold_bounds(n, n_folds: int = 3, test_share: float = 0.2):
    """Test ranges of expanding-window folds for a series of ``n`` rows.

    Returns two array columns: the first test position and one past the last
    test position of each fold f = 0..K-1, with t = max(1, floor(n * share)):
    ``[n - (K - f) t, n - (K - f - 1) t)``.  Positions before a fold's test
    block are its training rows.
    """
    t = F.greatest(F.lit(1), F.floor(n * F.lit(test_share)).cast("int"))
    lo = F.array(*[n - (n_folds - f) * t for f in range(n_folds)])
    hi = F.array(*[n - (n_folds - f - 1) * t for f in range(n_folds)])
    return lo, hi


def time_series_folds(df: DataFrame, keys, time: str, n_folds: int = 3, test_share: float = 0.2,
                      min_train: int = 2) -> DataFrame:
    """Expanding-window folds: one row per (series, fold, row) with role train/test.

    With n rows and t = max(1, floor(n * test_share)), fold f tests positions
    [n - (K - f) t, n - (K - f - 1) t) and trains on every earlier position.
    Series with n <= K get no folds; folds with fewer than ``min_train``
    training rows are skipped.  Rows after a fold's test block are left out.
    """
    w = Window.partitionBy(*keys).orderBy(time)
    pos = df.withColumn("position", (F.row_number().over(w) - 1).cast("int")) \
        .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    t = F.greatest(F.lit(1), F.floor(F.col("_n") * F.lit(test_share)).cast("int"))
    exploded = (pos.filter(F.col("_n") > n_folds)
                .withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))))
                .withColumn("_test_lo", F.col("_n") - (F.lit(n_folds) - F.col("fold")) * t)
                .withColumn("_test_hi", F.col("_n") - (F.lit(n_folds - 1) - F.col("fold")) * t))
    tagged = (exploded.filter(F.col("position") < F.col("_test_hi"))
              .withColumn("role", F.when(F.col("position") < F.col("_test_lo"), F.lit("train"))
                          .otherwise(F.lit("test"))))
    valid = tagged.filter(F.col("_test_lo") >= min_train)
    return valid.drop("_n", "_test_lo", "_test_hi").withColumn("fold", F.col("fold").cast("int"))
