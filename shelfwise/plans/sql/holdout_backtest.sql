-- Naive, moving-average and linear-trend forecasts per SKU on the 13 weeks from 2025-09-29.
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
), weekly AS (
  SELECT sku, CAST(date_trunc('week', sold_at) AS DATE) AS week_start, sum(units) AS units FROM valid GROUP BY 1, 2
), spine AS (
  SELECT sku, CAST(unnest(generate_series(min(week_start), DATE '2025-12-29', INTERVAL 7 DAY)) AS DATE) AS week_start
  FROM weekly GROUP BY sku
), hist AS (
  SELECT s.sku, s.week_start, CAST(coalesce(w.units, 0) AS BIGINT) AS units FROM spine s LEFT JOIN weekly w USING (sku, week_start)
), s AS (SELECT * FROM hist WHERE week_start <= DATE '2025-12-22'),
stats AS (
  SELECT sku,
         arg_max(units, week_start) FILTER (WHERE week_start < DATE '2025-09-29') AS naive,
         avg(units) FILTER (WHERE week_start < DATE '2025-09-29' AND week_start >= DATE '2025-09-01') AS ma,
         regr_slope(CAST(units AS DOUBLE), date_diff('day', DATE '2024-01-01', week_start) / 7.0e0)
           FILTER (WHERE week_start < DATE '2025-09-29' AND week_start >= DATE '2024-09-30') AS slope,
         regr_intercept(CAST(units AS DOUBLE), date_diff('day', DATE '2024-01-01', week_start) / 7.0e0)
           FILTER (WHERE week_start < DATE '2025-09-29' AND week_start >= DATE '2024-09-30') AS icpt,
         count(*) FILTER (WHERE week_start < DATE '2025-09-29' AND week_start >= DATE '2024-09-30') AS n
  FROM hist GROUP BY sku
), weeks AS (
  SELECT CAST(unnest(generate_series(DATE '2025-09-29', DATE '2025-12-22', INTERVAL 7 DAY)) AS DATE) AS week_start
), h AS (
  SELECT st.*, w.week_start, CAST(coalesce(s.units, 0) AS DOUBLE) AS a
  FROM stats st CROSS JOIN weeks w LEFT JOIN s ON s.sku = st.sku AND s.week_start = w.week_start
), long AS (
  SELECT sku, a, 'naive' AS method, CAST(naive AS DOUBLE) AS f FROM h
  UNION ALL SELECT sku, a, 'moving_average', ma FROM h
  UNION ALL SELECT sku, a, 'linear_trend',
                   CASE WHEN n >= 2 THEN icpt + slope * (date_diff('day', DATE '2024-01-01', week_start) / 7.0e0) END FROM h
)
SELECT sku, method,
       CASE WHEN count(f) > 0 THEN avg(CASE WHEN f IS NOT NULL AND a <> 0 THEN abs(f - a) / abs(a) * 100 END) END AS mape,
       CASE WHEN count(f) > 0 AND sum(a) <> 0 THEN sum(f - a) / sum(a) * 100 END AS bias
FROM long GROUP BY sku, method
