-- Moving-average holdout accuracy per category series, adjusted per scenario and horizon.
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
per_cat AS (SELECT c.category, h.week_start, sum(h.units) AS units FROM hist h LEFT JOIN (SELECT * FROM (SELECT upper(trim(sku)) AS sku, category, product_group, unit_cost,
         row_number() OVER (PARTITION BY upper(trim(sku)) ORDER BY updated_at DESC) AS rn FROM products) WHERE rn = 1) c USING (sku) GROUP BY 1, 2),
series AS (SELECT category, week_start, CAST(units AS BIGINT) AS units FROM per_cat
           UNION ALL SELECT 'all', week_start, CAST(sum(units) AS BIGINT) FROM per_cat GROUP BY week_start),
s AS (SELECT * FROM series WHERE week_start <= DATE '2025-12-22'),
stats AS (SELECT category, avg(units) FILTER (WHERE week_start < DATE '2025-09-29' AND week_start >= DATE '2025-09-01') AS ma
          FROM s GROUP BY category),
weeks AS (SELECT CAST(unnest(generate_series(DATE '2025-09-29', DATE '2025-12-22', INTERVAL 7 DAY)) AS DATE) AS week_start),
h AS (SELECT st.category, st.ma AS f, CAST(coalesce(s.units, 0) AS DOUBLE) AS a
      FROM stats st CROSS JOIN weeks w LEFT JOIN s ON s.category = st.category AND s.week_start = w.week_start),
acc AS (SELECT category,
               CASE WHEN count(f) > 0 THEN avg(CASE WHEN f IS NOT NULL AND a <> 0 THEN abs(f - a) / abs(a) * 100 END) END AS mape,
               CASE WHEN count(f) > 0 AND sum(a) <> 0 THEN sum(f - a) / sum(a) * 100 END AS bias
        FROM h GROUP BY category),
sc(scenario, error_add, bias_add) AS (VALUES ('base', 0.0e0, 0.0e0), ('promotion', 0.025e0, -1.2e0), ('slowdown', 0.015e0, 1.1e0)),
hz(horizon) AS (VALUES (30), (60), (90))
SELECT category, scenario, CAST(horizon AS INTEGER) AS horizon, mape, bias,
       mape + error_add * 100 + (horizon - 30) / 75.0e0 AS scenario_mape, bias + bias_add AS scenario_bias
FROM acc CROSS JOIN sc CROSS JOIN hz
