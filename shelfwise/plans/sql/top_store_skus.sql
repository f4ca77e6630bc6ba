-- The ten best-selling SKUs per store by 2025 revenue.
WITH lines AS (
  SELECT DISTINCT line_id, receipt_id, upper(trim(store_code)) AS store_code, upper(trim(sku)) AS sku, sold_at, units,
         revenue, cost, promoted, loaded_at
  FROM pos_lines
), valid AS (
  SELECT * FROM lines
  WHERE sku IN (SELECT upper(trim(sku)) FROM products WHERE sku IS NOT NULL)
    AND store_code IN (SELECT upper(trim(store_code)) FROM stores)
    AND units IS NOT NULL
    AND sold_at >= TIMESTAMP '2024-01-01' AND sold_at < TIMESTAMP '2026-01-01'
), cur AS (
  SELECT * FROM (
    SELECT upper(trim(sku)) AS sku, category, product_group, unit_cost,
           row_number() OVER (PARTITION BY upper(trim(sku)) ORDER BY updated_at DESC) AS rn
    FROM products) WHERE rn = 1
), per AS (
  SELECT store_code, sku, sum(revenue) AS revenue, sum(units) AS units FROM valid
  WHERE sold_at >= TIMESTAMP '2025-01-01' AND sold_at < TIMESTAMP '2026-01-01' GROUP BY 1, 2
)
SELECT store_code, CAST(rk AS INTEGER) AS rank, sku, CAST(revenue AS DECIMAL(28,2)) AS revenue, CAST(units AS BIGINT) AS units
FROM (SELECT *, row_number() OVER (PARTITION BY store_code ORDER BY revenue DESC, sku) AS rk FROM per) WHERE rk <= 10
