-- Slow, duplicate and low-profit flags per current SKU (2025 sales, latest shelf counts).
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
    SELECT upper(trim(sku)) AS sku, product, category, product_group, brand, size_ml, variant, unit_cost,
           row_number() OVER (PARTITION BY upper(trim(sku)) ORDER BY updated_at DESC) AS rn
    FROM products) WHERE rn = 1
), per AS (
  SELECT sku, sum(units) AS u, sum(revenue) AS r, sum(revenue - cost) AS g FROM valid
  WHERE sold_at >= TIMESTAMP '2025-01-01' AND sold_at < TIMESTAMP '2026-01-01' GROUP BY sku
), counts AS (
  SELECT sku, sum(greatest(coalesce(on_hand, 0), 0)) AS s FROM (
    SELECT store_code, upper(trim(sku)) AS sku, on_hand,
           row_number() OVER (PARTITION BY store_code, upper(trim(sku)) ORDER BY counted_at DESC, on_hand DESC NULLS LAST) AS rn
    FROM store_stock) WHERE rn = 1 GROUP BY sku
), b AS (
  SELECT c.sku, c.brand, c.category, c.product_group, c.size_ml, c.variant,
         CAST(coalesce(p.u, 0) AS BIGINT) AS units, CAST(coalesce(p.r, 0) AS DECIMAL(28,2)) AS revenue,
         CAST(coalesce(p.g, 0) AS DECIMAL(28,2)) AS gp, CAST(coalesce(k.s, 0) AS BIGINT) AS stock
  FROM cur c LEFT JOIN per p USING (sku) LEFT JOIN counts k USING (sku)
), f AS (
  SELECT *, stock > 0 AND (units <= 0 OR stock / (units / 52.0e0) >= 12) AS slow,
         brand IS NOT NULL AND category IS NOT NULL AND product_group IS NOT NULL AND size_ml IS NOT NULL
           AND variant IS NOT NULL
           AND row_number() OVER (PARTITION BY brand, category, product_group, size_ml, variant ORDER BY revenue DESC, sku) > 1
           AS duplicate,
         product_group IS NOT NULL AND count(*) OVER (PARTITION BY product_group) >= 10
           AND percent_rank() OVER (PARTITION BY product_group ORDER BY gp) < 0.1 AS low
  FROM b
)
SELECT sku, product_group, units, revenue, gp, stock, slow, duplicate, low, slow OR duplicate OR low AS flagged FROM f
