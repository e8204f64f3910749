"""Reference SQL (DuckDB dialect) for outliers, folds, simple forecasts, scans,
freshness and registry jobs."""

from ordercast.plans.monthly_sql import (DEDUP_LINES_CTE, MONTHLY_FEATURES_SQL, STEM_SQL,
                                          TYPED_LINES_CTE)

_FEATS = "WITH feats AS (" + MONTHLY_FEATURES_SQL + ")"

OUTLIER_FENCES_SQL = _FEATS + """
SELECT SkuName, count(*) AS n_rows, quantile_cont(NoOfPItems, 0.25) AS q1,
       quantile_cont(NoOfPItems, 0.75) AS q3,
       quantile_cont(NoOfPItems, 0.75) - quantile_cont(NoOfPItems, 0.25) AS iqr,
       quantile_cont(NoOfPItems, 0.25)
         - 1.5 * (quantile_cont(NoOfPItems, 0.75) - quantile_cont(NoOfPItems, 0.25)) AS lower,
       quantile_cont(NoOfPItems, 0.75)
         + 1.5 * (quantile_cont(NoOfPItems, 0.75) - quantile_cont(NoOfPItems, 0.25)) AS upper
FROM feats GROUP BY 1"""

OUTLIER_SPLIT_SQL = "WITH fences AS (" + OUTLIER_FENCES_SQL + """), feats AS (
""" + MONTHLY_FEATURES_SQL + """)
SELECT f.*, CASE WHEN fences.n_rows >= 3 AND f.NoOfPItems BETWEEN fences.lower AND fences.upper
                 THEN 'cleaned' ELSE 'outliers' END AS dataset
FROM feats f JOIN fences USING (SkuName)"""

_FOLDS_CTE = _FEATS + """,
pos AS (
  SELECT SkuName, OrderDate, NoOfPItems,
         row_number() OVER (PARTITION BY SkuName ORDER BY OrderDate) - 1 AS position,
         count(*) OVER (PARTITION BY SkuName) AS n
  FROM feats
),
fs AS (SELECT unnest([0, 1, 2]) AS fold),
bounds AS (
  SELECT DISTINCT SkuName, n, fold,
         n - (3 - fold) * greatest(1, CAST(floor(n * 0.2) AS INTEGER)) AS lo,
         n - (2 - fold) * greatest(1, CAST(floor(n * 0.2) AS INTEGER)) AS hi
  FROM pos, fs WHERE n > 3
),
folds AS (
  SELECT p.SkuName, CAST(b.fold AS INTEGER) AS fold, p.OrderDate, CAST(p.position AS INTEGER) AS position,
         CASE WHEN p.position < b.lo THEN 'train' ELSE 'test' END AS role, p.NoOfPItems, b.lo
  FROM pos p JOIN bounds b USING (SkuName)
  WHERE p.position < b.hi AND b.lo >= 2
)"""

SERIES_FOLDS_SQL = _FOLDS_CTE + "\nSELECT SkuName, fold, OrderDate, position, role FROM folds"

NAIVE_BACKTEST_SQL = _FOLDS_CTE + """,
lastv AS (SELECT SkuName, fold, NoOfPItems AS pred FROM folds WHERE position = lo - 1),
err AS (
  SELECT t.SkuName, t.fold, avg(abs(t.NoOfPItems - l.pred)) AS mae,
         sqrt(avg((t.NoOfPItems - l.pred) * (t.NoOfPItems - l.pred))) AS rmse
  FROM folds t JOIN lastv l USING (SkuName, fold) WHERE t.role = 'test' GROUP BY 1, 2
)
SELECT SkuName, CAST(count(*) AS INTEGER) AS n_folds, avg(mae) AS mae, avg(rmse) AS rmse
FROM err GROUP BY 1"""

BLEND_FORECASTS_SQL = _FEATS + """,
p AS (
  SELECT SkuName, OrderDate, Lag1 AS trees,
         CASE WHEN count(*) OVER (PARTITION BY SkuName) >= 4 THEN RollingMean END AS additive
  FROM feats
)
SELECT SkuName, OrderDate, trees, additive,
       coalesce(0.7 * trees + 0.3 * additive, trees, additive) AS yhat
FROM p"""

FUTURE_MONTH_ENDS_SQL = _FEATS + """
SELECT SkuName, CAST(s.step AS INTEGER) AS step,
       last_day(CAST(max(OrderDate) + to_months(s.step) AS DATE)) AS ds
FROM feats, (SELECT unnest([1, 2, 3]) AS step) s GROUP BY SkuName, s.step"""

SERIES_TAIL_SQL = _FEATS + """
SELECT SkuName, OrderDate,
       CAST(row_number() OVER (PARTITION BY SkuName ORDER BY OrderDate DESC) AS INTEGER) AS recency,
       NoOfPItems, Month, Year, Quarter, IsHoliday, Lag1, Lag2, RollingMean, RollingStd
FROM feats
QUALIFY recency <= 3"""

RECURSIVE_ROLLING_FORECAST_SQL = _FEATS + """,
t AS (
  SELECT SkuName, max(OrderDate) AS last_date,
         list(NoOfPItems ORDER BY OrderDate DESC) AS rev
  FROM feats GROUP BY 1
),
v AS (SELECT SkuName, last_date, rev[3] AS a, rev[2] AS b, rev[1] AS c FROM t),
y1 AS (SELECT *, (a + b + c) / 3 AS p1 FROM v),
y2 AS (SELECT *, (b + c + p1) / 3 AS p2 FROM y1),
y3 AS (SELECT *, (c + p1 + p2) / 3 AS p3 FROM y2)
SELECT SkuName, CAST(s AS INTEGER) AS step,
       last_day(CAST(last_date + to_months(s) AS DATE)) AS ds,
       CASE s WHEN 1 THEN p1 WHEN 2 THEN p2 ELSE p3 END AS yhat
FROM y3, (SELECT unnest([1, 2, 3]) AS s)"""

_SCANS_CTE = """WITH sc AS (
  SELECT scan_id, item_id, ts, CASE WHEN isnan(units) THEN NULL ELSE units END AS units,
         store_code, channel
  FROM scan_events WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY scan_id) = 1
)"""

CLEAN_SCAN_EVENTS_SQL = _SCANS_CTE + "\nSELECT * FROM sc"

SCAN_DAILY_DEMAND_SQL = _SCANS_CTE + """,
d AS (
  SELECT item_id, CAST(ts AS DATE) AS day, coalesce(sum(units), 0.0) AS units, count(*) AS n
  FROM sc WHERE item_id IS NOT NULL GROUP BY 1, 2
),
b AS (SELECT item_id, min(day) AS lo, max(day) AS hi FROM d GROUP BY 1),
g AS (
  SELECT item_id, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP),
                                              INTERVAL 1 DAY)) AS DATE) AS day
  FROM b
)
SELECT g.item_id, g.day, coalesce(d.units, 0.0) AS units, CAST(coalesce(d.n, 0) AS BIGINT) AS n_scans
FROM g LEFT JOIN d USING (item_id, day)"""

SCAN_STORE_DAILY_DEMAND_SQL = _SCANS_CTE + """,
d AS (
  SELECT item_id, store_code, CAST(ts AS DATE) AS day, coalesce(sum(units), 0.0) AS units, count(*) AS n
  FROM sc WHERE item_id IS NOT NULL GROUP BY 1, 2, 3
),
g AS (
  SELECT item_id, store_code, CAST(unnest(generate_series(
    CAST(min(day) AS TIMESTAMP), CAST(max(day) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM d GROUP BY 1, 2
)
SELECT g.item_id, g.store_code, g.day, coalesce(d.units, 0.0) AS net_units,
       CAST(coalesce(d.n, 0) AS BIGINT) AS n_scans
FROM g LEFT JOIN d ON d.item_id = g.item_id AND d.day = g.day
                  AND d.store_code IS NOT DISTINCT FROM g.store_code"""

ORDERED_VS_SOLD_SQL = _SCANS_CTE + "," + DEDUP_LINES_CTE + """,
o AS (
  SELECT (SELECT min(sku_code) FROM sku_master WHERE sku_name = SkuName) AS sku_code,
         last_day(OrderDate) AS month_end, sum(NoOfPItems) AS ordered
  FROM lines GROUP BY ALL
),
s AS (
  SELECT item_id AS sku_code, last_day(ts) AS month_end, coalesce(sum(units), 0.0) AS sold
  FROM sc WHERE item_id IN (SELECT sku_code FROM sku_master) GROUP BY ALL
)
SELECT sku_code, month_end, ordered, sold
FROM (SELECT * FROM o WHERE sku_code IS NOT NULL) FULL JOIN s USING (sku_code, month_end)"""

TRAINING_STAGE_COUNTS_SQL = "WITH split AS (" + OUTLIER_SPLIT_SQL + """),
s AS (SELECT dataset, SkuName, count(*) AS n FROM split GROUP BY ALL)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS input_rows, CAST(0 AS BIGINT) AS unfilled_targets,
       CAST(coalesce(sum(n) FILTER (WHERE dataset = 'cleaned'), 0) AS BIGINT) AS cleaned_rows,
       CAST(coalesce(sum(n) FILTER (WHERE dataset = 'outliers'), 0) AS BIGINT) AS outlier_rows,
       count(*) FILTER (WHERE dataset = 'cleaned' AND n >= 4) AS cleaned_trained,
       count(*) FILTER (WHERE dataset = 'cleaned' AND n < 4) AS cleaned_skipped,
       count(*) FILTER (WHERE dataset = 'outliers' AND n >= 4) AS outlier_trained,
       count(*) FILTER (WHERE dataset = 'outliers' AND n < 4) AS outlier_skipped
FROM s"""

LATE_LINE_REPORT_SQL = "WITH" + TYPED_LINES_CTE + """
SELECT batch_file, count(*) AS n_lines,
       count(*) FILTER (WHERE (year(loaded_at) * 12 + month(loaded_at))
                              - (year(OrderDate) * 12 + month(OrderDate)) > 1) AS n_late,
       min(CAST(OrderDate AS DATE)) AS earliest_order,
       CAST(max(date_diff('day', CAST(OrderDate AS DATE), CAST(loaded_at AS DATE))) AS INTEGER)
         AS max_delay_days
FROM typed WHERE OrderDate IS NOT NULL GROUP BY 1"""

LATEST_REGISTRY_VERSIONS_SQL = """
SELECT series, dataset, model_type, version, registry_id, model_name, mae, rmse, registered_at,
       CAST(count(DISTINCT version) OVER (PARTITION BY series, dataset, model_type) AS INTEGER)
         AS n_versions
FROM model_registry
QUALIFY row_number() OVER (PARTITION BY series, dataset, model_type
                           ORDER BY version DESC, registered_at DESC, registry_id DESC) = 1"""

REGISTER_MODELS_SQL = f"""
SELECT series, dataset, model_type, CAST(max(version) + 1 AS INTEGER) AS version,
       {STEM_SQL.format(col='series')} || '_' || model_type || '_20250201_000000' AS model_name,
       TIMESTAMP '2025-02-01 00:00:00' AS registered_at
FROM model_registry GROUP BY series, dataset, model_type"""


LATE_DEMAND_ESTIMATE_SQL = "WITH" + DEDUP_LINES_CTE + """,
placed AS (
  SELECT SkuName, NoOfPItems, loaded_at < TIMESTAMP '2024-10-15' AS early,
         year(OrderDate) * 12 + month(OrderDate) AS m, year(loaded_at) * 12 + month(loaded_at) - m AS delay
  FROM lines
),
months AS (SELECT SkuName, m, sum(NoOfPItems) FILTER (early) AS reported, sum(NoOfPItems) AS actual,
                  count(*) FILTER (early) AS n FROM placed GROUP BY 1, 2),
grid AS (SELECT SkuName, unnest(range(min(m) FILTER (n > 0), max(m) FILTER (n > 0) + 1)) AS m FROM months GROUP BY 1),
shares AS (
  SELECT a.age, (count(*) FILTER (p.delay <= a.age)) / nullif(count(p.delay), 0) AS completeness
  FROM (SELECT unnest(range(1, 13)) AS age) a
  LEFT JOIN (SELECT delay FROM placed WHERE early AND 2024 * 12 + 10 - m > 12) p ON true GROUP BY 1
)
SELECT g.SkuName, last_day(make_date((g.m - 1) // 12, (g.m - 1) % 12 + 1, 1)) AS month_end,
       coalesce(reported, 0) AS reported, completeness,
       coalesce(reported, 0) / nullif(completeness, 0) AS estimate, coalesce(actual, 0) AS actual
FROM grid g JOIN shares s ON s.age = 2024 * 12 + 10 - g.m LEFT JOIN months USING (SkuName, m)"""

COMING_HOLIDAYS_SQL = """
WITH known AS (SELECT DISTINCT CAST(date AS DATE) AS d, name FROM holidays WHERE country = 'PK'),
names AS (SELECT name, max(d) AS latest, count(DISTINCT strftime(d, '%m-%d')) = 1 AS fixed
          FROM known GROUP BY 1 HAVING count(*) > 1),
days AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2027-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY)) AS DATE) AS date)
SELECT date, name, 'fixed' AS kind FROM names JOIN days ON strftime(date, '%m-%d') = strftime(latest, '%m-%d') WHERE fixed
UNION ALL
SELECT date, name, 'lunar' FROM names JOIN days ON NOT fixed
 AND date IN (SELECT latest + CAST(round(k * 354.367) AS INTEGER) FROM (SELECT unnest(range(1, 20)) AS k))"""
