"""Reference SQL (DuckDB dialect) for the ledger, panel and sample-preparation jobs.

Stated independently of the Spark plans: calendars are generated grids,
gaps are filled by joining to them, and supplier filling uses
``last_value``/``first_value`` windows.
"""

from ordercast.plans.monthly_sql import PARSED_DATE_SQL, PARSED_QTY_SQL, SCRUBBED_LINES_CTE

LEDGER_CTE = SCRUBBED_LINES_CTE + f""",
l AS (
  SELECT CAST({PARSED_DATE_SQL} AS DATE) AS order_date,
         coalesce(PONumber, 'No Order') AS order_number,
         coalesce(SkuName, 'No Product') AS product_id,
         coalesce(SupplierName, 'No Supplier') AS supplier,
         coalesce({PARSED_QTY_SQL}, 0.0) AS quantity
  FROM scrubbed
),
lv AS (SELECT * FROM l WHERE order_date IS NOT NULL),
lb AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM lv),
cal AS (
  SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY))
              AS DATE) AS order_date
  FROM lb
),
ledger AS (
  SELECT * FROM lv
  UNION ALL
  SELECT order_date, 'No Order', 'No Product', 'No Supplier', 0.0 FROM cal
  WHERE order_date NOT IN (SELECT order_date FROM lv)
)"""

DAILY_LEDGER_SQL = "WITH" + LEDGER_CTE + "\nSELECT * FROM ledger"

DAILY_HOLIDAY_FLAGS_SQL = "WITH" + LEDGER_CTE + """,
h AS (SELECT date, count(DISTINCT name) AS n FROM holidays WHERE country = 'PK' GROUP BY 1)
SELECT cal.order_date AS date, CAST(CASE WHEN h.n IS NULL THEN 0 ELSE 1 END AS INTEGER) AS is_holiday,
       CAST(coalesce(h.n, 0) AS INTEGER) AS n_holidays
FROM cal LEFT JOIN h ON h.date = cal.order_date"""


def _panel_cte(key: str, per_day_sql: str) -> str:
    return f""",
pd AS ({per_day_sql}),
pb AS (SELECT {key}, min(order_date) AS lo, max(order_date) AS hi FROM pd GROUP BY 1),
grid AS (
  SELECT {key}, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP),
                                            INTERVAL 1 DAY)) AS DATE) AS order_date
  FROM pb
),
j AS (SELECT g.{key}, g.order_date, pd.q, pd.s FROM grid g LEFT JOIN pd USING ({key}, order_date)),
f AS (
  SELECT {key}, order_date, greatest(coalesce(q, 0.0), 0.0) AS quantity,
         coalesce(s,
           last_value(s IGNORE NULLS) OVER (PARTITION BY {key} ORDER BY order_date
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(s IGNORE NULLS) OVER (PARTITION BY {key} ORDER BY order_date
                                             ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
           AS supplier
  FROM j
),
panel AS (
  SELECT {key}, order_date, quantity, supplier,
         CAST(date_diff('day', (SELECT min(order_date) FROM f), order_date) AS INTEGER) AS time_idx,
         CAST(isodow(order_date) - 1 AS INTEGER) AS dayofweek,
         CAST(month(order_date) AS INTEGER) AS month
  FROM f
)"""


PANEL_CTE = LEDGER_CTE + _panel_cte(
    "product_id",
    "SELECT product_id, order_date, sum(quantity) AS q, min(supplier) AS s FROM ledger GROUP BY ALL")

BRAND_PANEL_CTE = LEDGER_CTE + _panel_cte(
    "brand",
    "SELECT m.brand, l.order_date, sum(l.quantity) AS q, min(l.supplier) AS s "
    "FROM ledger l JOIN sku_master m ON l.product_id = m.sku_name GROUP BY ALL")

DAILY_PANEL_SQL = "WITH" + PANEL_CTE + "\nSELECT * FROM panel"
BRAND_DAILY_PANEL_SQL = "WITH" + BRAND_PANEL_CTE + "\nSELECT * FROM panel"

SPLIT_CTE = PANEL_CTE + """,
kept AS (SELECT * FROM panel QUALIFY count(*) OVER (PARTITION BY product_id) >= 44),
cut AS (SELECT CAST(max(order_date) - INTERVAL 14 DAY AS DATE) AS c FROM kept),
split AS (SELECT kept.*, kept.order_date <= (SELECT c FROM cut) AS training FROM kept),
codes AS (
  SELECT 'product_id' AS column_name, v AS value, CAST(row_number() OVER (ORDER BY v) AS INTEGER) AS code
  FROM (SELECT DISTINCT product_id AS v FROM split WHERE training AND product_id IS NOT NULL)
  UNION ALL
  SELECT 'supplier', v, CAST(row_number() OVER (ORDER BY v) AS INTEGER)
  FROM (SELECT DISTINCT supplier AS v FROM split WHERE training AND supplier IS NOT NULL)
),
vr AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY order_date DESC) AS rn FROM split),
valid AS (
  SELECT product_id,
         max(order_date) FILTER (WHERE rn = 15) AS origin_date,
         list(quantity ORDER BY order_date) FILTER (WHERE rn > 14 AND rn <= 44) AS history,
         list(quantity ORDER BY order_date) FILTER (WHERE rn <= 14) AS horizon,
         max(supplier) FILTER (WHERE rn = 15) AS osup
  FROM vr GROUP BY 1
)"""

HOLDOUT_SPLIT_SQL = "WITH" + SPLIT_CTE + "\nSELECT * FROM split"

CATEGORY_CODES_SQL = "WITH" + SPLIT_CTE + "\nSELECT * FROM codes"

TARGET_SCALES_SQL = "WITH" + SPLIT_CTE + """
SELECT product_id, count(*) AS n_train, avg(quantity) AS center, stddev_samp(quantity) AS scale
FROM split WHERE training GROUP BY 1"""

WINDOW_SAMPLES_SQL = "WITH" + SPLIT_CTE + """,
t AS (
  SELECT product_id, order_date, supplier,
         row_number() OVER (PARTITION BY product_id ORDER BY order_date) - 1 AS pos,
         list(quantity) OVER (PARTITION BY product_id ORDER BY order_date
                              ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS history,
         list(quantity) OVER (PARTITION BY product_id ORDER BY order_date
                              ROWS BETWEEN 1 FOLLOWING AND 14 FOLLOWING) AS horizon
  FROM split WHERE training
)
SELECT t.product_id, t.order_date AS origin_date, history, horizon,
       CAST(len(history) AS INTEGER) AS history_length, CAST(len(horizon) AS INTEGER) AS horizon_length,
       coalesce(pc.code, 0) AS product_code, coalesce(sc.code, 0) AS supplier_code
FROM t
LEFT JOIN codes pc ON pc.column_name = 'product_id' AND pc.value = t.product_id
LEFT JOIN codes sc ON sc.column_name = 'supplier' AND sc.value = t.supplier
WHERE pos >= 14 AND len(horizon) >= 1"""

VALIDATION_WINDOWS_SQL = "WITH" + SPLIT_CTE + """
SELECT v.product_id, origin_date, history, horizon,
       coalesce(pc.code, 0) AS product_code, coalesce(sc.code, 0) AS supplier_code
FROM valid v
LEFT JOIN codes pc ON pc.column_name = 'product_id' AND pc.value = v.product_id
LEFT JOIN codes sc ON sc.column_name = 'supplier' AND sc.value = v.osup"""

QUANTILE_LOSS_NAIVE_SQL = "WITH" + SPLIT_CTE + """,
qs AS (SELECT unnest(CAST([0.02, 0.1, 0.25, 0.5, 0.75, 0.9, 0.98] AS DOUBLE[])) AS quantile),
p AS (
  SELECT quantile, horizon, list_sort(history) AS s, (len(history) - 1) * quantile AS pos
  FROM valid, qs
),
pred AS (
  SELECT quantile, horizon,
         s[CAST(floor(pos) AS INTEGER) + 1]
           + (pos - floor(pos)) * (s[CAST(ceil(pos) AS INTEGER) + 1] - s[CAST(floor(pos) AS INTEGER) + 1])
           AS yhat
  FROM p
),
pts AS (SELECT quantile, yhat, unnest(horizon) AS actual FROM pred)
SELECT quantile, avg(greatest(quantile * (actual - yhat), (quantile - 1) * (actual - yhat))) AS loss,
       count(*) AS n_points
FROM pts GROUP BY 1"""

PANEL_STAGE_COUNTS_SQL = "WITH" + SPLIT_CTE + """,
tw AS (
  SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY order_date) - 1 AS pos,
         count(*) OVER (PARTITION BY product_id) AS n
  FROM split WHERE training
)
SELECT (SELECT count(*) FROM ledger) AS ledger_rows,
       (SELECT count(DISTINCT product_id) FROM panel) AS panel_products,
       (SELECT count(*) FROM panel) AS panel_rows,
       (SELECT count(DISTINCT product_id) FROM split) AS kept_products,
       (SELECT count(*) FROM split WHERE training) AS training_rows,
       (SELECT count(*) FROM split WHERE NOT training) AS holdout_rows,
       (SELECT count(*) FROM tw WHERE pos >= 14 AND pos < n - 1) AS train_samples,
       (SELECT count(*) FROM valid) AS validation_samples"""
