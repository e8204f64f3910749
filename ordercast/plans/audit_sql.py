"""Reference SQL (DuckDB dialect) for the readiness audit jobs.

``audit_sql`` takes CTE text that defines ``src(i, ts, y)`` and states the
per-item diagnostics and the one-row report over it.
"""

from ordercast.plans.ledger_sql import LEDGER_CTE
from ordercast.plans.monthly_sql import DAILY_DEMAND_SQL, MONTHLY_FEATURES_SQL

_ITEM_CTES = """
r AS (SELECT * FROM src WHERE ts IS NOT NULL AND i IS NOT NULL),
g AS (
  SELECT i, ts, y,
         (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY i ORDER BY ts))) / 1000000.0 AS gap
  FROM r
),
gm AS (
  SELECT i, count(*) AS n, median(gap) AS med, count(gap) AS ng, min(ts) AS first_ts,
         max(ts) AS last_ts, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.75) AS q3
  FROM g GROUP BY i
),
gj AS (
  SELECT gm.i,
         count(*) FILTER (WHERE abs(g.gap - gm.med) < 1) AS n_regular,
         count(*) FILTER (WHERE g.y < gm.q1 - 1.5 * (gm.q3 - gm.q1)
                            OR g.y > gm.q3 + 1.5 * (gm.q3 - gm.q1)) AS n_out
  FROM g JOIN gm USING (i) GROUP BY gm.i
),
st AS (
  SELECT gm.i, gm.n AS n_rows, CASE WHEN gm.n >= 3 THEN gm.med END AS median_gap_s,
         CASE WHEN gm.ng = 0 THEN 1.0 ELSE gj.n_regular / gm.ng END AS regularity,
         CASE WHEN gm.q3 - gm.q1 IS NULL OR gm.q3 - gm.q1 = 0 THEN 0.0 ELSE gj.n_out / gm.n END
           AS outlier_rate,
         gm.first_ts, gm.last_ts
  FROM gm JOIN gj USING (i)
),
fm AS (
  SELECT (SELECT CAST(m AS DOUBLE) FROM (
            SELECT round_even(median_gap_s, 0) AS m, count(*) AS c FROM st
            WHERE median_gap_s IS NOT NULL GROUP BY 1 ORDER BY c DESC, m ASC LIMIT 1)) AS mode_s
),
cv AS (
  SELECT st.i,
         CASE WHEN st.n_rows > 1 AND fm.mode_s > 0 THEN
           (SELECT count(DISTINCT r.ts) FROM r WHERE r.i = st.i
              AND (epoch_us(r.ts) - epoch_us(st.first_ts)) % CAST(fm.mode_s * 1000000 AS BIGINT) = 0)
           / (floor((epoch_us(st.last_ts) - epoch_us(st.first_ts))
                    / CAST(fm.mode_s * 1000000 AS BIGINT)) + 1)
         END AS coverage
  FROM st, fm
),
items AS (SELECT st.*, cv.coverage FROM st JOIN cv USING (i))"""

_REPORT = """,
prof AS (
  SELECT count(*) FILTER (WHERE ts IS NOT NULL) AS rows,
         count(*) FILTER (WHERE ts IS NULL) AS dropped_time_na,
         count(*) FILTER (WHERE ts IS NOT NULL AND y < 0) AS negative_target_values,
         count(*) FILTER (WHERE ts IS NOT NULL AND y IS NULL)
           / nullif(count(*) FILTER (WHERE ts IS NOT NULL), 0) AS target_missing_rate
  FROM src
),
agg AS (
  SELECT count(*) AS n_items,
         CAST(coalesce(min(n_rows), 0) AS INTEGER) AS series_length_min,
         CAST(coalesce(floor(quantile_cont(n_rows, 0.25)), 0) AS INTEGER) AS series_length_p25,
         CAST(coalesce(floor(quantile_cont(n_rows, 0.5)), 0) AS INTEGER) AS series_length_median,
         coalesce(median(regularity), 1.0) AS regularity_score_median,
         median(coverage) AS calendar_coverage_median,
         coalesce(median(outlier_rate), 0.0) AS outlier_rate_median
  FROM items
),
rep AS (
  SELECT prof.*, agg.n_items, series_length_min, series_length_p25, series_length_median,
         fm.mode_s AS inferred_frequency_mode, regularity_score_median,
         calendar_coverage_median, outlier_rate_median,
         list_filter([
           CASE WHEN n_items >= 50 OR series_length_median >= 100 THEN 'enough_data' END,
           CASE WHEN series_length_median >= 24 THEN 'enough_history' END,
           CASE WHEN target_missing_rate <= 0.05 THEN 'low_missing' END,
           CASE WHEN negative_target_values = 0 THEN 'no_negatives' END,
           CASE WHEN regularity_score_median >= 0.8 OR fm.mode_s IS NOT NULL
                THEN 'regular_frequency' END], lambda x: x IS NOT NULL) AS readiness_flags
  FROM prof, agg, fm
)
SELECT rows, dropped_time_na, negative_target_values, target_missing_rate, n_items,
       series_length_min, series_length_p25, series_length_median, inferred_frequency_mode,
       regularity_score_median, calendar_coverage_median, outlier_rate_median, readiness_flags,
       round(len(readiness_flags) / 5.0, 2) AS readiness_score_0_1,
       CASE WHEN round(len(readiness_flags) / 5.0, 2) >= 0.6 THEN 'Ready for DeepAR'
            WHEN round(len(readiness_flags) / 5.0, 2) >= 0.4 THEN 'Probably OK with preprocessing'
            ELSE 'Not ready' END AS verdict
FROM rep"""

_SCAN_SRC = """WITH src AS (
  SELECT item_id AS i, ts, CASE WHEN isnan(units) THEN NULL ELSE units END AS y FROM scan_events
),"""

SERIES_DIAGNOSTICS_SQL = _SCAN_SRC + _ITEM_CTES + """
SELECT i AS item_id, n_rows, median_gap_s, regularity, coverage, outlier_rate FROM items"""

READINESS_REPORT_SQL = _SCAN_SRC + _ITEM_CTES + _REPORT

READINESS_REPORT_LEDGER_SQL = "WITH" + LEDGER_CTE + """,
src AS (SELECT product_id AS i, CAST(order_date AS TIMESTAMP) AS ts, quantity AS y FROM ledger),""" \
    + _ITEM_CTES + _REPORT

READINESS_REPORT_FEATURES_SQL = "WITH feats AS (" + MONTHLY_FEATURES_SQL + """),
src AS (SELECT SkuName AS i, CAST(OrderDate AS TIMESTAMP) AS ts, NoOfPItems AS y FROM feats),""" \
    + _ITEM_CTES + _REPORT

_PRODUCT_DAYS = "WITH d AS (" + DAILY_DEMAND_SQL + """),
src AS (SELECT SkuName AS i, CAST(order_day AS TIMESTAMP) AS ts, NoOfPItems AS y FROM d),"""
_BRAND_DAYS = "WITH d AS (" + DAILY_DEMAND_SQL + """),
b AS (SELECT sku_name, arg_min(brand, sku_code) AS brand FROM sku_master GROUP BY 1),
src AS (SELECT brand AS i, CAST(order_day AS TIMESTAMP) AS ts, sum(NoOfPItems) AS y
        FROM d JOIN b ON sku_name = SkuName GROUP BY ALL),"""

BRAND_READINESS_REPORT_SQL = "SELECT 'product' AS level, * FROM (" + _PRODUCT_DAYS + _ITEM_CTES + _REPORT \
    + ") UNION ALL SELECT 'brand', * FROM (" + _BRAND_DAYS + _ITEM_CTES + _REPORT + ")"

READINESS_RECOMMENDATIONS_SQL = "WITH report AS (" + READINESS_REPORT_SQL + """)
SELECT list_filter([
         CASE WHEN target_missing_rate > 0 THEN 'Impute or drop missing target values per series.' END,
         CASE WHEN negative_target_values > 0 THEN 'Clip or investigate negative target values.' END,
         CASE WHEN regularity_score_median < 0.8
              THEN 'Resample to a fixed frequency per item and fill gaps with zero or NA.' END,
         CASE WHEN series_length_median < 24
              THEN 'Collect more history per series. DeepAR benefits from longer sequences.' END,
         CASE WHEN n_items < 10 THEN 'Add more items or switch to a single-series model.' END],
         lambda x: x IS NOT NULL) AS recommendations,
       printf('Rows=%d, Items=%d, MedianLen=%d, NegTarget=%d, MissRate=%.3f, RegScoreMed=%.2f, '
              || 'Freq=%s, Score=%.1f, Verdict=%s',
              rows, n_items, series_length_median, negative_target_values, target_missing_rate,
              regularity_score_median,
              CASE WHEN inferred_frequency_mode IS NULL THEN 'None' ELSE
                printf('%d days %02d:%02d:%02d',
                       CAST(inferred_frequency_mode AS BIGINT) // 86400,
                       (CAST(inferred_frequency_mode AS BIGINT) % 86400) // 3600,
                       (CAST(inferred_frequency_mode AS BIGINT) % 3600) // 60,
                       CAST(inferred_frequency_mode AS BIGINT) % 60) END,
              readiness_score_0_1, verdict) AS summary
FROM report"""

