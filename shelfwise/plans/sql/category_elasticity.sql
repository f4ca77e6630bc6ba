-- Reaction of weekly units to price per category, from each SKU's own price changes.
WITH valid AS (
  SELECT DISTINCT line_id, receipt_id, upper(trim(store_code)) AS store_code, upper(trim(sku)) AS sku, sold_at, units,
         revenue, loaded_at
  FROM pos_lines
  WHERE upper(trim(sku)) IN (SELECT upper(trim(sku)) FROM products WHERE sku IS NOT NULL)
    AND upper(trim(store_code)) IN (SELECT upper(trim(store_code)) FROM stores)
    AND units IS NOT NULL AND sold_at >= TIMESTAMP '2024-01-01' AND sold_at < TIMESTAMP '2026-01-01'
), cur AS (
  SELECT * FROM (
    SELECT upper(trim(sku)) AS sku, category, lead_days,
           row_number() OVER (PARTITION BY upper(trim(sku)) ORDER BY updated_at DESC) AS rn
    FROM products) WHERE rn = 1
), weekly AS (
  SELECT sku, q, (2 * cents + q) // (2 * q) AS p FROM (
    SELECT sku, date_trunc('week', sold_at) AS week, CAST(sum(units) AS BIGINT) AS q, CAST(sum(revenue) * 100 AS BIGINT) AS cents
    FROM valid WHERE units > 0 GROUP BY 1, 2)
), used AS (
  SELECT sku, ln(p) AS x, ln(q) AS y FROM weekly WHERE p > 0
  QUALIFY min(p) OVER (PARTITION BY sku) < max(p) OVER (PARTITION BY sku)
), centred AS (
  SELECT sku, x - avg(x) OVER (PARTITION BY sku) AS x, y - avg(y) OVER (PARTITION BY sku) AS y FROM used
)
SELECT category, count(DISTINCT centred.sku) AS skus, count(x) AS weeks, sum(x * y) / sum(x * x) AS elasticity
FROM cur LEFT JOIN centred USING (sku) GROUP BY category
