-- Clean till lines: one row per valid line_id with standardised codes.
WITH lines AS (
  SELECT DISTINCT line_id, receipt_id, upper(trim(store_code)) AS store_code, upper(trim(sku)) AS sku,
         sold_at, units, revenue, cost, promoted, channel, loaded_at
  FROM pos_lines
)
SELECT * FROM lines
WHERE sku IN (SELECT upper(trim(sku)) FROM products WHERE sku IS NOT NULL)
  AND store_code IN (SELECT upper(trim(store_code)) FROM stores)
  AND units IS NOT NULL
  AND sold_at >= TIMESTAMP '2024-01-01' AND sold_at < TIMESTAMP '2026-01-01'
