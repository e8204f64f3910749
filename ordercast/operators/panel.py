"""Daily ledger and dense daily panels.

The ledger keeps every scrubbed line (under canonical names) and adds one
filler row per calendar day without orders.  The filler calendar is built
from the distinct order days only - a set bounded by the calendar span -
and appended with a union, so the line table itself is never joined.

The panel aggregates the ledger to one row per (series, day) before any
window runs; gap filling, forward filling of the supplier and the calendar
indices then work on that bounded set inside one shuffle by series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercast.functions.calendar import monday_weekday
from ordercast.functions.text import parse_order_timestamp, parse_quantity
from ordercast.session import materialize
from ordercast.operators.resample import fill_period_gaps

CANONICAL_NAMES = {"PONumber": "order_number", "OrderDate": "order_date", "SkuName": "product_id",
                   "SupplierName": "supplier", "NoOfPItems": "quantity"}

# Defaults for cells that stay empty in the ledger (real lines and filler days alike).
LEDGER_DEFAULTS = {"order_number": "No Order", "product_id": "No Product",
                   "supplier": "No Supplier"}

LEDGER_COLUMNS = ["order_date", "order_number", "product_id", "supplier", "quantity"]


def ledger_lines(scrubbed: DataFrame, keep=()) -> DataFrame:
    """Scrubbed order lines -> canonical ledger lines (no filler days yet).

    ``order_date`` is the calendar day of the parsed date (rows without one
    are dropped); unparseable or missing quantities become 0.  Extra columns
    named in ``keep`` pass through.
    """
    renamed = scrubbed.withColumnsRenamed(CANONICAL_NAMES)
    typed = renamed.select(
        F.to_date(parse_order_timestamp(F.col("order_date"))).alias("order_date"),
        "order_number", "product_id", "supplier",
        F.coalesce(parse_quantity(F.col("quantity")), F.lit(0.0)).alias("quantity"),
        *keep)
    return typed.filter(F.col("order_date").isNotNull()).na.fill(LEDGER_DEFAULTS)


def filler_days(lines: DataFrame, date_col: str = "order_date", by=()) -> DataFrame:
    """Days between the first and last ``date_col`` (per ``by`` group) without a line."""
    days = lines.select(*by, date_col).distinct()
    bounds = days.groupBy(*by).agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    calendar = bounds.select(*by, F.explode(F.sequence("_lo", "_hi")).alias(date_col))
    return calendar.join(days, [*by, date_col], "left_anti")


def fill_ledger_calendar(lines: DataFrame, by=()) -> DataFrame:
    """Append one filler row (``No Order``, ``No Product``, ``No Supplier``, 0) per empty day."""
    fillers = filler_days(lines, "order_date", by).select(
        *by, "order_date",
        *[F.lit(LEDGER_DEFAULTS[c]).alias(c) for c in ("order_number", "product_id", "supplier")],
        F.lit(0.0).alias("quantity"))
    return lines.unionByName(fillers.select(*lines.columns))


def build_ledger(scrubbed: DataFrame) -> DataFrame:
    return fill_ledger_calendar(ledger_lines(scrubbed)).select(*LEDGER_COLUMNS)


def ledger_by_day(lines: DataFrame) -> DataFrame:
    """The ledger of ``lines`` summed to one row per (product_id, order_date).

    ``quantity`` is the day's sum, ``supplier`` its smallest and ``n_rows`` its ledger rows.
    The lines are read once: the days without any come from the sums.
    """
    sums = materialize(lines.groupBy("product_id", "order_date").agg(
        F.sum("quantity").alias("quantity"), F.min("supplier").alias("supplier"),
        F.count(F.lit(1)).alias("n_rows")))
    fillers = filler_days(sums).select(
        F.lit(LEDGER_DEFAULTS["product_id"]).alias("product_id"), "order_date", F.lit(0.0).alias("quantity"),
        F.lit(LEDGER_DEFAULTS["supplier"]).alias("supplier"), F.lit(1).cast("long").alias("n_rows"))
    return sums.unionByName(fillers)


def daily_panel(per_day: DataFrame, key: str = "product_id", date_col: str = "order_date",
                target: str = "quantity", static: str = "supplier") -> DataFrame:
    """Dense daily panel per series from one row per ``key`` and day.

    One row per series and day from its first to its last day: the target is
    the day's sum (0 on empty days) floored at 0; the static attribute is the
    smallest value of the day, carried forward over empty days; ``time_idx``
    counts days from the panel's first day, ``dayofweek`` runs Monday 0 to
    Sunday 6.
    """
    per_day = per_day.select(key, date_col, target, static)
    dense = fill_period_gaps(per_day, [key], date_col, "day", zero_cols=(target,),
                             carry_cols=(static,))
    # Gap filling never extends a series before its first day, so the panel's
    # first day is the first day of the aggregated input.
    first_day = F.broadcast(per_day.agg(F.min(date_col).alias("_first")))
    d = F.col(date_col)
    return (dense.crossJoin(first_day)
            .select(key, date_col,
                    F.greatest(F.col(target), F.lit(0.0)).alias(target),
                    F.col(static),
                    F.datediff(d, F.col("_first")).cast("int").alias("time_idx"),
                    monday_weekday(d).cast("int").alias("dayofweek"),
                    F.month(d).cast("int").alias("month")))


def brand_daily(per_product: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Daily product sums added up per brand, by an exact product-name match."""
    names = catalogue.select(F.col("sku_name").alias("product_id"), "brand")
    return (per_product.join(names, "product_id")
            .groupBy("brand", "order_date")
            .agg(F.sum("quantity").alias("quantity"), F.min("supplier").alias("supplier")))
