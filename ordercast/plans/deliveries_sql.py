"""Reference SQL (DuckDB dialect) for the delivery-driven and streaming jobs.

Each states the final table after all deliveries as one batch query:
per-delivery ledgers partitioned by ``batch_file``, the latest delivery per
key; first arrivals of repeated lines; scan totals per clock hour.
"""

from ordercast.plans.ledger_sql import DAILY_LEDGER_SQL
from ordercast.plans.monthly_sql import PARSED_DATE_SQL, PARSED_QTY_SQL, SCRUBBED_LINES_CTE, \
    TYPED_LINES_CTE

STAGE_RAW_BATCHES_SQL = "SELECT * FROM po_lines"

LEDGER_FEATURE_UPSERT_SQL = "WITH" + SCRUBBED_LINES_CTE + f""",
l AS (
  SELECT CAST({PARSED_DATE_SQL} AS DATE) AS order_date,
         coalesce(PONumber, 'No Order') AS order_number,
         coalesce(SkuName, 'No Product') AS product_id,
         coalesce(SupplierName, 'No Supplier') AS supplier,
         coalesce({PARSED_QTY_SQL}, 0.0) AS quantity, batch_file, loaded_at
  FROM scrubbed
),
lv AS (SELECT * FROM l WHERE order_date IS NOT NULL),
lb AS (SELECT batch_file, loaded_at, min(order_date) AS lo, max(order_date) AS hi
       FROM lv GROUP BY 1, 2),
cal AS (
  SELECT batch_file, loaded_at,
         CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY))
              AS DATE) AS order_date
  FROM lb
),
ledger AS (
  SELECT * FROM lv
  UNION ALL
  SELECT c.order_date, 'No Order', 'No Product', 'No Supplier', 0.0, c.batch_file, c.loaded_at
  FROM cal c WHERE NOT EXISTS (SELECT 1 FROM lv WHERE lv.batch_file = c.batch_file
                                                  AND lv.order_date = c.order_date)
),
winners AS (
  SELECT * FROM ledger
  QUALIFY row_number() OVER (PARTITION BY batch_file, order_date, product_id
                             ORDER BY quantity DESC, order_number DESC, supplier DESC) = 1
)
SELECT order_date, product_id, order_number, supplier, quantity, batch_file, loaded_at
FROM winners
QUALIFY row_number() OVER (PARTITION BY order_date, product_id
                           ORDER BY loaded_at DESC, batch_file DESC) = 1"""



def _as_of(time: str) -> str:
    return LEDGER_FEATURE_UPSERT_SQL.replace(
        "FROM po_lines", f"FROM (SELECT * FROM po_lines WHERE loaded_at < TIMESTAMP '{time}')")


FEATURE_TABLE_CHANGES_SQL = "WITH a AS (" + _as_of("2024-01-01") + "), b AS (" + _as_of("2025-01-01") + """)
SELECT order_date, product_id, CASE WHEN a.quantity IS NULL THEN 'added' ELSE 'replaced' END AS change,
       a.quantity AS old_quantity, b.quantity AS new_quantity, b.batch_file
FROM b LEFT JOIN a USING (order_date, product_id)
WHERE a.quantity IS NULL OR (a.order_number, a.supplier, a.quantity) <> (b.order_number, b.supplier, b.quantity)"""

PUBLISHED_DEMAND_CHECK_SQL = "WITH p AS (SELECT product_id, count(*) AS n, sum(quantity) AS q FROM (" \
    + LEDGER_FEATURE_UPSERT_SQL + ") GROUP BY 1), l AS (SELECT product_id, count(*) AS n, sum(quantity) AS q FROM (" \
    + DAILY_LEDGER_SQL + """) GROUP BY 1)
SELECT product_id, coalesce(l.n, 0) AS ledger_rows, coalesce(l.q, 0) AS ledger_quantity,
       coalesce(p.n, 0) AS published_rows, coalesce(p.q, 0) AS published_quantity
FROM l FULL JOIN p USING (product_id)"""

STREAMING_LEDGER_UPSERT_SQL = LEDGER_FEATURE_UPSERT_SQL

STREAMING_MONTHLY_DEMAND_SQL = "WITH" + TYPED_LINES_CTE + """,
first_arrival AS (
  SELECT * FROM typed
  WHERE PONumber IS NOT NULL AND OrderDate IS NOT NULL AND SkuName IS NOT NULL
    AND SupplierName IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY PONumber, OrderDate, SkuName, SupplierName, NoOfPItems
                             ORDER BY loaded_at, batch_file) = 1
)
SELECT SkuName, last_day(OrderDate) AS OrderDate, sum(NoOfPItems) AS NoOfPItems,
       count(*) AS n_lines
FROM first_arrival
WHERE (year(loaded_at) * 12 + month(loaded_at)) - (year(OrderDate) * 12 + month(OrderDate)) <= 1
GROUP BY 1, 2"""

STREAMING_SCAN_HOURLY_SQL = """
WITH sc AS (
  SELECT scan_id, item_id, ts, CASE WHEN isnan(units) THEN NULL ELSE units END AS units
  FROM scan_events WHERE ts IS NOT NULL AND item_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY scan_id) = 1
)
SELECT item_id, date_trunc('hour', ts) AS hour_start, coalesce(sum(units), 0.0) AS net_units,
       count(*) AS n_scans, count(*) FILTER (WHERE units < 0) AS n_returns
FROM sc GROUP BY 1, 2"""
