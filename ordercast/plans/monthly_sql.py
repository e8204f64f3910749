"""Reference SQL (DuckDB dialect) stating what the monthly jobs return.

Tests run these over the same Parquet tables, registered as views under
their table names, and compare the results with the Spark jobs.  They are
written as plain, independent SQL: a calendar grid joined to the sums,
rather than the window-based gap filling the Spark jobs use.
"""

# White space stripped from both ends of a cell (RE2 syntax).
_EDGE = r"'^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$'"
_TOKENS = "('', 'N/A', 'n/a', '-', 'null', 'NULL')"


def _trim(c: str) -> str:
    return f"regexp_replace({c}, {_EDGE}, '', 'g') AS {c}"


def _untoken(c: str) -> str:
    return f"CASE WHEN {c} IN {_TOKENS} THEN NULL ELSE {c} END AS {c}"


_CELLS = ("PONumber", "OrderDate", "SkuName", "SupplierName", "NoOfPItems")

SCRUBBED_LINES_CTE = f"""
trimmed AS (
  SELECT {', '.join(_trim(c) for c in _CELLS)}, batch_file, loaded_at FROM po_lines
),
scrubbed AS (
  SELECT {', '.join(_untoken(c) for c in _CELLS)}, batch_file, loaded_at
  FROM trimmed
  WHERE NOT (PONumber IS NULL AND OrderDate IS NULL AND SkuName IS NULL
             AND SupplierName IS NULL AND NoOfPItems IS NULL)
)"""

PARSED_DATE_SQL = r"""CASE
      WHEN regexp_full_match(OrderDate, '[0-9]+(\.[0-9]+)?')
        THEN CAST(DATE '1899-12-30' + TRY_CAST(regexp_extract(OrderDate, '^[0-9]+') AS INTEGER) AS TIMESTAMP)
      WHEN regexp_full_match(OrderDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN try_strptime(OrderDate, '%Y-%m-%d')
      WHEN regexp_full_match(OrderDate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(OrderDate, '%Y-%m-%d %H:%M:%S')
    END"""

PARSED_QTY_SQL = r"""CASE WHEN regexp_full_match(NoOfPItems, '-?[0-9]+(\.[0-9]+)?')
      THEN TRY_CAST(NoOfPItems AS DOUBLE) END"""

TYPED_LINES_CTE = SCRUBBED_LINES_CTE + f""",
typed AS (
  SELECT PONumber, {PARSED_DATE_SQL} AS OrderDate, SkuName, SupplierName,
         TRY_CAST(NoOfPItems AS DOUBLE) AS NoOfPItems, batch_file, loaded_at
  FROM scrubbed
  WHERE regexp_full_match(NoOfPItems, '-?[0-9]+(\\.[0-9]+)?')
)"""

DEDUP_LINES_CTE = TYPED_LINES_CTE + """,
dedup AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (PARTITION BY PONumber, OrderDate, SkuName, SupplierName, NoOfPItems
                             ORDER BY loaded_at, batch_file) = 1
),
lines AS (
  SELECT * FROM dedup
  WHERE PONumber IS NOT NULL AND OrderDate IS NOT NULL AND SkuName IS NOT NULL
    AND SupplierName IS NOT NULL AND NoOfPItems IS NOT NULL
)"""

CLEAN_ORDER_LINES_SQL = "WITH" + SCRUBBED_LINES_CTE + "\nSELECT * FROM scrubbed"

TYPED_ORDER_LINES_SQL = "WITH" + TYPED_LINES_CTE + "\nSELECT * FROM typed"

DEDUP_ORDER_LINES_SQL = "WITH" + DEDUP_LINES_CTE + "\nSELECT * FROM dedup"


def _demand_sql(trunc: str, step: str, label: str) -> str:
    return "WITH" + DEDUP_LINES_CTE + f""",
periods AS (
  SELECT SkuName, CAST(date_trunc('{trunc}', OrderDate) AS DATE) AS p, sum(NoOfPItems) AS q
  FROM lines GROUP BY ALL
),
bounds AS (SELECT SkuName, min(p) AS lo, max(p) AS hi FROM periods GROUP BY 1),
grid AS (
  SELECT SkuName, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP),
                                              INTERVAL {step})) AS DATE) AS p
  FROM bounds
)
SELECT g.SkuName, {label} AS OrderDate, CAST(coalesce(periods.q, 0) AS DOUBLE) AS NoOfPItems
FROM grid g LEFT JOIN periods USING (SkuName, p)"""


MONTHLY_DEMAND_SQL = _demand_sql("month", "1 MONTH", "last_day(g.p)")
WEEKLY_DEMAND_SQL = _demand_sql("week", "7 DAY", "CAST(g.p + INTERVAL 6 DAY AS DATE)")
QUARTERLY_DEMAND_SQL = _demand_sql("quarter", "3 MONTH",
                                   "last_day(CAST(g.p + INTERVAL 2 MONTH AS DATE))")

DAILY_DEMAND_SQL = "WITH" + DEDUP_LINES_CTE + """
SELECT SkuName, CAST(OrderDate AS DATE) AS order_day, sum(NoOfPItems) AS NoOfPItems,
       count(*) AS n_lines
FROM lines GROUP BY ALL"""


def _features_sql(key: str, demand_cte: str, include_current: bool = True) -> str:
    frame = ("ROWS BETWEEN 2 PRECEDING AND CURRENT ROW" if include_current
             else "ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING")
    return demand_cte + f""",
kept AS (SELECT * FROM dense QUALIFY count(*) OVER (PARTITION BY {key}) >= 3),
hdays AS (SELECT DISTINCT date FROM holidays WHERE country = 'PK')
SELECT {key}, OrderDate, NoOfPItems,
       CAST(month(OrderDate) AS INTEGER) AS Month, CAST(year(OrderDate) AS INTEGER) AS Year,
       CAST(quarter(OrderDate) AS INTEGER) AS Quarter,
       CAST(CASE WHEN OrderDate IN (SELECT date FROM hdays) THEN 1 ELSE 0 END AS INTEGER) AS IsHoliday,
       coalesce(lag(NoOfPItems, 1) OVER w, 0) AS Lag1,
       coalesce(lag(NoOfPItems, 2) OVER w, 0) AS Lag2,
       CASE WHEN count(NoOfPItems) OVER r = 3 THEN avg(NoOfPItems) OVER r ELSE 0 END AS RollingMean,
       CASE WHEN count(NoOfPItems) OVER r = 3 THEN stddev_samp(NoOfPItems) OVER r ELSE 0 END
         AS RollingStd
FROM kept
WINDOW w AS (PARTITION BY {key} ORDER BY OrderDate),
       r AS (PARTITION BY {key} ORDER BY OrderDate {frame})"""


_MONTHLY_DENSE_CTE = "WITH" + DEDUP_LINES_CTE + """,
periods AS (
  SELECT SkuName, CAST(date_trunc('month', OrderDate) AS DATE) AS p, sum(NoOfPItems) AS q
  FROM lines GROUP BY ALL
),
bounds AS (SELECT SkuName, min(p) AS lo, max(p) AS hi FROM periods GROUP BY 1),
grid AS (
  SELECT SkuName, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP),
                                              INTERVAL 1 MONTH)) AS DATE) AS p
  FROM bounds
),
dense AS (
  SELECT g.SkuName, last_day(g.p) AS OrderDate, CAST(coalesce(periods.q, 0) AS DOUBLE) AS NoOfPItems
  FROM grid g LEFT JOIN periods USING (SkuName, p)
)"""

MONTHLY_FEATURES_SQL = _features_sql("SkuName", _MONTHLY_DENSE_CTE)
MONTHLY_FEATURES_NO_LEAK_SQL = _features_sql("SkuName", _MONTHLY_DENSE_CTE, include_current=False)
WEEKLY_FEATURES_SQL = _features_sql("SkuName", f"WITH dense AS ({WEEKLY_DEMAND_SQL})")

_BRAND_DENSE_CTE = "WITH" + DEDUP_LINES_CTE + """,
periods AS (
  SELECT s.brand, CAST(date_trunc('month', l.OrderDate) AS DATE) AS p, sum(l.NoOfPItems) AS q
  FROM lines l JOIN sku_master s ON l.SkuName = s.sku_name GROUP BY ALL
),
bounds AS (SELECT brand, min(p) AS lo, max(p) AS hi FROM periods GROUP BY 1),
grid AS (
  SELECT brand, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP),
                                            INTERVAL 1 MONTH)) AS DATE) AS p
  FROM bounds
),
dense AS (
  SELECT g.brand, last_day(g.p) AS OrderDate, CAST(coalesce(periods.q, 0) AS DOUBLE) AS NoOfPItems
  FROM grid g LEFT JOIN periods USING (brand, p)
)"""

BRAND_MONTHLY_FEATURES_SQL = _features_sql("brand", _BRAND_DENSE_CTE)

QUARANTINE_BAD_LINES_SQL = f"""
WITH trimmed AS (
  SELECT {', '.join(_trim(c) for c in _CELLS)}, batch_file, loaded_at FROM po_lines
),
s AS (
  SELECT {', '.join(_untoken(c) for c in _CELLS)}, batch_file, loaded_at,
         (PONumber IS NULL AND OrderDate IS NULL AND SkuName IS NULL AND SupplierName IS NULL
          AND NoOfPItems IS NULL) AS is_blank
  FROM trimmed
),
f AS (SELECT *, {PARSED_QTY_SQL} AS q, {PARSED_DATE_SQL} AS d FROM s),
r AS (
  SELECT *, CASE WHEN is_blank THEN 'blank'
                 WHEN q IS NULL THEN 'bad_quantity'
                 WHEN d IS NULL THEN 'bad_date'
                 WHEN PONumber IS NULL OR SkuName IS NULL OR SupplierName IS NULL THEN 'missing_field'
            END AS reason0
  FROM f
),
dups AS (
  SELECT * FROM r WHERE reason0 IS NULL
  QUALIFY row_number() OVER (PARTITION BY PONumber, d, SkuName, SupplierName, q
                             ORDER BY loaded_at, batch_file, OrderDate, NoOfPItems) > 1
)
SELECT PONumber, OrderDate, SkuName, SupplierName, NoOfPItems, batch_file, loaded_at,
       reason0 AS reason FROM r WHERE reason0 IS NOT NULL
UNION ALL
SELECT PONumber, OrderDate, SkuName, SupplierName, NoOfPItems, batch_file, loaded_at,
       'duplicate' AS reason FROM dups"""

# File-safe stem of a name column: trimmed, then each unsafe character -> '_'.
STEM_SQL = (r"regexp_replace(regexp_replace({col}, '^[\s\x{{0B}}\x{{85}}\p{{Z}}]+|[\s\x{{0B}}\x{{85}}\p{{Z}}]+$',"
            r" '', 'g'), '[^\p{{L}}\p{{Nd}}_\-]', '_', 'g')")

SKU_NAME_STEMS_SQL = f"""
SELECT sku_code, sku_name, {STEM_SQL.format(col='sku_name')} AS stem
FROM sku_master"""

LOAD_STAGE_COUNTS_SQL = "WITH" + DEDUP_LINES_CTE + """,
dense AS (""" + MONTHLY_DEMAND_SQL + """),
per_series AS (SELECT SkuName, count(*) AS n FROM dense GROUP BY 1)
SELECT (SELECT count(*) FROM po_lines) AS input_rows,
       (SELECT count(*) FROM po_lines) - (SELECT count(*) FROM scrubbed) AS blank_rows,
       (SELECT count(*) FROM scrubbed) - (SELECT count(*) FROM typed) AS bad_quantity_rows,
       (SELECT count(*) FROM typed) - (SELECT count(*) FROM dedup) AS duplicate_rows,
       (SELECT count(*) FROM dedup) - (SELECT count(*) FROM lines) AS incomplete_rows,
       (SELECT count(*) FROM lines) AS kept_lines,
       (SELECT count(*) FROM per_series WHERE n >= 3) AS series_kept,
       (SELECT count(*) FROM per_series WHERE n < 3) AS series_short,
       (SELECT coalesce(sum(n), 0) FROM per_series WHERE n >= 3) AS feature_rows"""
