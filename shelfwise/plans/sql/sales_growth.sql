-- Revenue in 2025 against 2024 per SKU, per category and in total.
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
  SELECT v.sku, cur.category,
         coalesce(sum(revenue) FILTER (WHERE year(sold_at) = 2025), 0) AS sales,
         coalesce(sum(revenue) FILTER (WHERE year(sold_at) = 2024), 0) AS prior_sales
  FROM valid v LEFT JOIN cur USING (sku) GROUP BY 1, 2
), rolled AS (
  SELECT 'sku' AS level, category, sku, sales, prior_sales FROM per
  UNION ALL SELECT 'category', category, NULL, sum(sales), sum(prior_sales) FROM per GROUP BY category
  UNION ALL SELECT 'total', NULL, NULL, sum(sales), sum(prior_sales) FROM per
)
SELECT level, category, sku, CAST(sales AS DECIMAL(28,2)) AS sales, CAST(prior_sales AS DECIMAL(28,2)) AS prior_sales,
       CASE WHEN prior_sales <> 0 THEN (CAST(sales AS DOUBLE) / CAST(prior_sales AS DOUBLE) - 1) * 100 END AS growth_pct
FROM rolled
