-- The weekly demand table after all load batches: weeks with lines, with the latest load time.
WITH c AS (WITH lines AS (
  SELECT DISTINCT line_id, receipt_id, upper(trim(store_code)) AS store_code, upper(trim(sku)) AS sku,
         sold_at, units, revenue, cost, promoted, channel, loaded_at
  FROM pos_lines
)
SELECT * FROM lines
WHERE sku IN (SELECT upper(trim(sku)) FROM products WHERE sku IS NOT NULL)
  AND store_code IN (SELECT upper(trim(store_code)) FROM stores)
  AND units IS NOT NULL
  AND sold_at >= TIMESTAMP '2024-01-01' AND sold_at < TIMESTAMP '2026-01-01'
)
SELECT sku, CAST(date_trunc('week', sold_at) AS DATE) AS week_start, CAST(sum(units) AS BIGINT) AS units,
       CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue, CAST(count(*) AS BIGINT) AS lines, max(loaded_at) AS last_loaded
FROM c GROUP BY 1, 2
