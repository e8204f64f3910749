"""Scrubbing, typing and de-duplication of raw order lines.

Order of steps (each is one narrow projection or filter, except the
de-duplication, which is one hash aggregate with map-side combine):

1. ``scrub_order_lines``   trim Unicode white space, drop blank rows, null tokens.
2. ``type_order_lines``    parse quantities and dates; drop unusable quantities.
3. ``dedup_order_lines``   keep the earliest delivery of each repeated line.
4. ``drop_incomplete``     drop lines with a null business value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercast.functions.text import (NULL_TOKENS, nullify_tokens, parse_order_timestamp,
                                      parse_quantity, strip_edges)
from ordercast.sources.tables import ORDER_LINE_COLUMNS

BUSINESS = list(ORDER_LINE_COLUMNS)


def _all_null(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNull()
    return cond


def any_null(cols) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def computed_once(df: DataFrame, cols=BUSINESS) -> DataFrame:
    """The same rows, whose ``cols`` are worked out once however many filters follow.

    Spark moves a filter below the expressions that it reads and so repeats them for every row and
    every filter; it moves none below ``inline``.
    """
    others = [c for c in df.columns if c not in cols]
    return df.select(*others, F.inline(F.array(F.struct(*cols)))).select(*df.columns)


def trim_cells(df: DataFrame, cols=BUSINESS) -> DataFrame:
    """Strip leading and trailing Unicode white space from the given text cells."""
    return df.withColumns({c: strip_edges(F.col(c)) for c in cols})


def drop_blank_rows(df: DataFrame, cols=BUSINESS) -> DataFrame:
    """Drop rows whose given cells are all null."""
    return df.filter(~_all_null(cols))


def nullify_token_cells(df: DataFrame, cols=BUSINESS, tokens=NULL_TOKENS) -> DataFrame:
    """Turn whole-cell null tokens into nulls."""
    return df.withColumns({c: nullify_tokens(F.col(c), tokens) for c in cols})


def scrub_order_lines(raw: DataFrame, cols=BUSINESS, tokens=NULL_TOKENS) -> DataFrame:
    """Trim, then drop blank rows, then null the tokens (in that order).

    Because blank rows are dropped before tokens are nulled, a row made only
    of tokens survives as a row of nulls.
    """
    trimmed = drop_blank_rows(computed_once(trim_cells(raw, cols), cols), cols)
    return nullify_token_cells(trimmed, cols, tokens)


def type_order_lines(scrubbed: DataFrame) -> DataFrame:
    """Parse quantity and order date; lines whose quantity is unusable go.

    A null or unparseable ``OrderDate`` stays as a null timestamp.
    """
    typed = scrubbed.withColumns({"NoOfPItems": parse_quantity(F.col("NoOfPItems")),
                                  "OrderDate": parse_order_timestamp(F.col("OrderDate"))})
    return computed_once(typed).filter(F.col("NoOfPItems").isNotNull())


def staged_lines(raw: DataFrame) -> DataFrame:
    """Every raw line with typed cells and the ``stage`` it gets to.

    ``blank`` lines are dropped by ``scrub_order_lines``, ``bad_quantity`` lines by
    ``type_order_lines``, and ``typed`` lines pass both.
    """
    trimmed = trim_cells(raw).withColumn("_blank", _all_null(BUSINESS))
    typed = nullify_token_cells(trimmed).withColumns({
        "NoOfPItems": parse_quantity(F.col("NoOfPItems")), "OrderDate": parse_order_timestamp(F.col("OrderDate"))})
    stage = (F.when(F.col("_blank"), "blank").when(F.col("NoOfPItems").isNull(), "bad_quantity")
             .otherwise("typed"))
    return typed.withColumn("stage", stage).drop("_blank")


def dedup_order_lines(typed: DataFrame, value_cols=BUSINESS,
                      order_cols=("loaded_at", "batch_file")) -> DataFrame:
    """Keep one row per group equal in ``value_cols`` (two nulls are equal).

    The kept row is the earliest by ``order_cols``.  Written as a hash
    aggregate of ``min(struct(order_cols))`` so duplicates collapse map-side
    before the shuffle; the grouping key is the full line, so a hot product
    does not concentrate in one task.
    """
    first = F.min(F.struct(*[F.col(c) for c in order_cols])).alias("_first")
    out = typed.groupBy(*value_cols).agg(first)
    picked = {c: F.col(f"_first.{c}").alias(c) for c in order_cols}
    return out.select(*[picked.get(c, F.col(c)) for c in typed.columns])


def drop_incomplete(df: DataFrame, cols=BUSINESS) -> DataFrame:
    """Drop rows with a null in any of ``cols``."""
    return df.filter(~any_null(cols))


def model_ready_lines(raw: DataFrame) -> DataFrame:
    """Scrubbed, typed, de-duplicated, complete order lines."""
    return drop_incomplete(dedup_order_lines(type_order_lines(scrub_order_lines(raw))))


def quarantine_order_lines(raw: DataFrame) -> DataFrame:
    """Every raw line the monthly job does not use, with the first reason it fails.

    Reasons, checked in order: ``blank`` (all five cells null once trimmed of
    nothing but white space), ``bad_quantity``, ``bad_date``,
    ``missing_field``, ``duplicate`` (an earlier passing line, by loaded_at
    then batch_file, has the same five typed values; exact copies keep one).
    Kept lines plus quarantined lines cover the input exactly once.
    """
    trimmed = computed_once(trim_cells(raw)).withColumn("_blank", _all_null(BUSINESS))
    tokened = nullify_token_cells(trimmed)
    qty = parse_quantity(F.col("NoOfPItems"))
    ts = parse_order_timestamp(F.col("OrderDate"))
    with_reason = (tokened
                   .withColumn("_qty", qty)
                   .withColumn("_ts", ts)
                   .withColumn("reason",
                               F.when(F.col("_blank"), F.lit("blank"))
                               .when(F.col("_qty").isNull(), F.lit("bad_quantity"))
                               .when(F.col("_ts").isNull(), F.lit("bad_date"))
                               .when(any_null(["PONumber", "SkuName", "SupplierName"]),
                                     F.lit("missing_field"))))
    with_reason = computed_once(with_reason, [*BUSINESS, "_qty", "_ts", "reason"])
    # Among lines passing every check, all but the earliest of a group are duplicates.
    # Lines of one delivery that type alike but were written differently (a serial
    # day and its ISO date) are ordered by their text, so the choice is repeatable.
    key = [F.col("PONumber"), F.col("_ts"), F.col("SkuName"), F.col("SupplierName"), F.col("_qty")]
    passing = with_reason.filter(F.col("reason").isNull())
    ranked = passing.withColumn(
        "_rank", F.row_number().over(
            _window(key).orderBy("loaded_at", "batch_file", "OrderDate", "NoOfPItems")))
    dups = ranked.filter(F.col("_rank") > 1).withColumn("reason", F.lit("duplicate"))
    failed = with_reason.filter(F.col("reason").isNotNull())
    cols = BUSINESS + ["batch_file", "loaded_at", "reason"]
    return failed.select(*cols).unionByName(dups.select(*cols))


def _window(keys):
    from pyspark.sql import Window
    return Window.partitionBy(*keys)
