-- Simple exponential smoothing (alpha 0.3) of each SKU's weekly units through 2025-12-22, by recursion.
WITH RECURSIVE lines AS (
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
), weekly AS (
  SELECT sku, CAST(date_trunc('week', sold_at) AS DATE) AS week_start, sum(units) AS units FROM valid GROUP BY 1, 2
), spine AS (
  SELECT sku, CAST(unnest(generate_series(min(week_start), DATE '2025-12-29', INTERVAL 7 DAY)) AS DATE) AS week_start
  FROM weekly GROUP BY sku
), hist AS (
  SELECT s.sku, s.week_start, CAST(coalesce(w.units, 0) AS BIGINT) AS units FROM spine s LEFT JOIN weekly w USING (sku, week_start)
), s AS (
  SELECT sku, week_start, units, row_number() OVER (PARTITION BY sku ORDER BY week_start) AS t
  FROM hist WHERE week_start <= DATE '2025-12-22'
), lvl(sku, t, level) AS (
  SELECT sku, t, CAST(units AS DOUBLE) FROM s WHERE t = 1
  UNION ALL
  SELECT s.sku, s.t, 0.3e0 * s.units + 0.7e0 * lvl.level FROM lvl JOIN s ON s.sku = lvl.sku AND s.t = lvl.t + 1
)
SELECT l.sku, CAST(l.t AS BIGINT) AS weeks, l.level, 13 * l.level AS forecast_13w
FROM lvl l JOIN (SELECT sku, max(t) AS t FROM s GROUP BY sku) m USING (sku, t)
