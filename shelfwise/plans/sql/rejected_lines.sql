-- Rejected till lines, once per line_id, with the first failed check (sku, store, units, sale time).
WITH lines AS (
  SELECT DISTINCT line_id, upper(trim(store_code)) AS store_code, upper(trim(sku)) AS sku, sold_at, units, revenue, loaded_at
  FROM pos_lines
), c AS (
  SELECT *, CASE WHEN sku IS NULL OR sku NOT IN (SELECT upper(trim(sku)) FROM products WHERE sku IS NOT NULL) THEN 'unknown_sku'
                 WHEN store_code IS NULL OR store_code NOT IN (SELECT upper(trim(store_code)) FROM stores) THEN 'unknown_store'
                 WHEN units IS NULL THEN 'null_units'
                 WHEN sold_at IS NULL OR sold_at < TIMESTAMP '2024-01-01' OR sold_at >= TIMESTAMP '2026-01-01' THEN 'bad_time'
            END AS reject_reason
  FROM lines
)
SELECT * FROM c WHERE reject_reason IS NOT NULL
