"""Calendar, holiday, lag and rolling features per series, plus imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def add_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Month, Year and Quarter of the period label."""
    d = F.col(date_col)
    return df.withColumns({"Month": F.month(d), "Year": F.year(d), "Quarter": F.quarter(d)})


#: Days between two recurrences of a holiday that follows the moon.
LUNAR_YEAR = 354.367
#: Years after the holiday table's last one whose holidays are worked out.
YEARS_AHEAD = 10


def recurring_holidays(holidays: DataFrame, country: str = "PK", years: int = YEARS_AHEAD) -> DataFrame:
    """Holidays of the ``years`` after the last one in the table, by the dates of each name so far.

    A name that always falls on one day of the year stays there (29 February in leap years);
    any other recurs every ``LUNAR_YEAR`` days after its latest date.  Names with a single date
    are left out.  Returns ``date``, ``name`` and ``kind``.
    """
    known = holidays.where((F.col("country") == country) & F.col("name").isNotNull() & F.col("date").isNotNull()).select(
        "name", F.col("date").cast("date").alias("date")).distinct()
    names = known.groupBy("name").agg(
        F.max("date").alias("latest"), F.count(F.lit(1)).alias("n"),
        (F.count_distinct(F.date_format("date", "MM-dd")) == 1).alias("fixed")).where("n > 1")
    last = known.agg(F.year(F.max("date")).alias("last_year"))
    steps = F.sequence(F.lit(1), F.lit(2 * years + 2))
    # In years without a 29 February, that day comes out as the 28th and is dropped below.
    yearly = F.transform(steps, lambda k: F.add_months("latest", 12 * k))
    lunar = F.transform(steps, lambda k: F.date_add("latest", F.round(k * F.lit(LUNAR_YEAR)).cast("int")))
    dates = names.crossJoin(F.broadcast(last)).select(
        "name", "latest", "last_year", "fixed", F.explode(F.when(F.col("fixed"), yearly).otherwise(lunar)).alias("date"))
    ahead = F.year("date") - F.col("last_year")
    return dates.where((ahead > 0) & (ahead <= years) & (~F.col("fixed") | (F.day("date") == F.day("latest")))).select(
        "date", "name", F.when(F.col("fixed"), "fixed").otherwise("lunar").alias("kind"))


def holiday_dates(holidays: DataFrame, country: str = "PK") -> DataFrame:
    """Distinct public-holiday dates of one country, with holiday-name counts.

    Years that the table lacks have the recurring holidays.
    """
    known = holidays.where(F.col("country") == country).select(F.col("date").cast("date").alias("date"), "name")
    return known.unionByName(recurring_holidays(holidays, country).select("date", "name")).groupBy("date").agg(
        F.count_distinct("name").cast("int").alias("n_holidays"))


def add_holiday_flag(df: DataFrame, date_col: str, holidays: DataFrame,
                     country: str = "PK", flag_col: str = "IsHoliday") -> DataFrame:
    """1 when ``date_col`` is a public holiday of ``country``, else 0.

    The holiday calendar is small and does not grow with the data, so Spark broadcasts it.
    """
    days = (holiday_dates(holidays, country).select(
        F.col("date").alias("_hday")))
    joined = df.join(days, F.col(date_col).cast("date") == F.col("_hday"), "left")
    return joined.withColumn(flag_col, F.when(F.col("_hday").isNotNull(), 1).otherwise(0)
                             .cast("int")).drop("_hday")


def add_lags(df: DataFrame, keys, time: str, target: str, n_lags: int = 2,
             prefix: str = "Lag") -> DataFrame:
    """``Lag1..LagN``: the target 1..N rows earlier in the series, 0 where absent."""
    w = Window.partitionBy(*keys).orderBy(time)
    return df.withColumns({f"{prefix}{i}": F.coalesce(F.lag(target, i).over(w), F.lit(0.0))
                           for i in range(1, n_lags + 1)})


def add_rolling(df: DataFrame, keys, time: str, target: str, window: int = 3,
                include_current: bool = True, mean_col: str = "RollingMean",
                std_col: str = "RollingStd") -> DataFrame:
    """Rolling mean and sample standard deviation over ``window`` rows.

    With ``include_current`` the frame is the current row and the
    ``window - 1`` before it; otherwise the ``window`` rows before it, so the
    feature never contains the target.  Both are 0 until the frame is full.
    """
    w = Window.partitionBy(*keys).orderBy(time)
    frame = w.rowsBetween(1 - window, 0) if include_current else w.rowsBetween(-window, -1)
    full = F.count(target).over(frame) == window
    return df.withColumns({
        mean_col: F.when(full, F.avg(target).over(frame)).otherwise(F.lit(0.0)),
        std_col: F.when(full, F.stddev_samp(target).over(frame)).otherwise(F.lit(0.0)),
    })


def forward_fill(df: DataFrame, keys, time: str, col: str) -> DataFrame:
    """Carry the last known value of ``col`` forward inside each series."""
    w = Window.partitionBy(*keys).orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(col, F.last(col, ignorenulls=True).over(w))


def mean_fill(df: DataFrame, keys, col: str) -> DataFrame:
    """Fill remaining nulls of ``col`` with the series mean; all-null series stay null."""
    return df.withColumn(col, F.coalesce(F.col(col), F.avg(col).over(Window.partitionBy(*keys))))


def impute_target(df: DataFrame, keys, time: str, col: str) -> DataFrame:
    """Forward fill, then the series mean taken after the forward fill."""
    return mean_fill(forward_fill(df, keys, time, col), keys, col)
