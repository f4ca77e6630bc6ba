-- Weekly net units, revenue and lines per SKU, zero-filled from its first week to 2025-12-29.
WITH lines AS (
  SELECT DISTINCT line_id, upper(trim(store_code)) AS store_code, upper(trim(sku)) AS sku, sold_at, units, revenue
  FROM pos_lines
), valid AS (
  SELECT * FROM lines
  WHERE sku IN (SELECT upper(trim(sku)) FROM products WHERE sku IS NOT NULL)
    AND store_code IN (SELECT upper(trim(store_code)) FROM stores)
    AND units IS NOT NULL
    AND sold_at >= TIMESTAMP '2024-01-01' AND sold_at < TIMESTAMP '2026-01-01'
), weekly AS (
  SELECT sku, CAST(date_trunc('week', sold_at) AS DATE) AS week_start, sum(units) AS units,
         sum(revenue) AS revenue, count(*) AS lines
  FROM valid GROUP BY 1, 2
), spine AS (
  SELECT sku, CAST(unnest(generate_series(min(week_start), DATE '2025-12-29', INTERVAL 7 DAY)) AS DATE) AS week_start
  FROM weekly GROUP BY sku
)
SELECT s.sku, s.week_start, CAST(coalesce(w.units, 0) AS BIGINT) AS units,
       CAST(coalesce(w.revenue, 0) AS DECIMAL(28,2)) AS revenue, CAST(coalesce(w.lines, 0) AS BIGINT) AS lines
FROM spine s LEFT JOIN weekly w USING (sku, week_start)
