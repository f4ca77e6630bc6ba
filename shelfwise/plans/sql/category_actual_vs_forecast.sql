-- Actual and trailing-mean forecast of the category series for the first 4, 8 or 12 weeks from 2025-09-29.
WITH hist AS (WITH lines AS (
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
),
per_cat AS (SELECT c.category, h.week_start, sum(h.units) AS units FROM hist h LEFT JOIN (SELECT sku, category FROM (SELECT upper(trim(sku)) AS sku, category,
         row_number() OVER (PARTITION BY upper(trim(sku)) ORDER BY updated_at DESC) AS rn FROM products) WHERE rn = 1) c USING (sku) GROUP BY 1, 2),
series AS (SELECT category, week_start, CAST(units AS BIGINT) AS units FROM per_cat
           UNION ALL SELECT 'all', week_start, CAST(sum(units) AS BIGINT) FROM per_cat GROUP BY week_start),
f AS (SELECT *, avg(units) OVER (PARTITION BY category ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS forecast
      FROM series),
k AS (SELECT *, CAST(date_diff('day', DATE '2025-09-29', week_start) / 7 AS INTEGER) AS pos FROM f
      WHERE week_start BETWEEN DATE '2025-09-29' AND DATE '2025-12-15'),
h(horizon, n) AS (VALUES (30, 4), (60, 8), (90, 12))
SELECT category, CAST(horizon AS INTEGER) AS horizon, pos, week_start, CAST(units AS BIGINT) AS actual, forecast
FROM k JOIN h ON k.pos < h.n
