-- Shared baskets, confidence and lift for every pair of SKUs on one receipt.
WITH valid AS (
  SELECT DISTINCT line_id, receipt_id, upper(trim(store_code)) AS store_code, upper(trim(sku)) AS sku, sold_at, units,
         revenue, loaded_at
  FROM pos_lines
  WHERE upper(trim(sku)) IN (SELECT upper(trim(sku)) FROM products WHERE sku IS NOT NULL)
    AND upper(trim(store_code)) IN (SELECT upper(trim(store_code)) FROM stores)
    AND units IS NOT NULL AND sold_at >= TIMESTAMP '2024-01-01' AND sold_at < TIMESTAMP '2026-01-01'
), items AS (
  SELECT DISTINCT receipt_id, sku FROM valid WHERE units > 0
), per_sku AS (SELECT sku, count(*) AS n FROM items GROUP BY sku),
pairs AS (
  SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS baskets_ab
  FROM items a JOIN items b ON a.receipt_id = b.receipt_id AND a.sku < b.sku GROUP BY 1, 2
)
SELECT sku_a, sku_b, a.n AS baskets_a, b.n AS baskets_b, baskets_ab, baskets_ab / a.n AS confidence_ab,
       baskets_ab / b.n AS confidence_ba,
       CAST(baskets_ab AS DOUBLE) * (SELECT count(DISTINCT receipt_id) FROM items) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN per_sku a ON a.sku = sku_a JOIN per_sku b ON b.sku = sku_b
