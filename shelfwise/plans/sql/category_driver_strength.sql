-- 100 x |correlation| of weekly units with four drivers per category.
WITH f AS (WITH lines AS (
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
  SELECT sku, CAST(date_trunc('week', sold_at) AS DATE) AS week_start, sum(units) AS units,
         sum(revenue) FILTER (WHERE units > 0) AS pos_rev, sum(units) FILTER (WHERE units > 0) AS pos_units,
         count(*) FILTER (WHERE promoted) AS promo_lines, count(promoted) AS promo_known
  FROM valid GROUP BY 1, 2
), spine AS (
  SELECT sku, CAST(unnest(generate_series(min(week_start), DATE '2025-12-29', INTERVAL 7 DAY)) AS DATE) AS week_start
  FROM weekly GROUP BY sku
), hist AS (
  SELECT s.sku, s.week_start, CAST(coalesce(w.units, 0) AS BIGINT) AS units, w.pos_rev, w.pos_units,
         w.promo_lines, w.promo_known, cur.category
  FROM spine s LEFT JOIN weekly w USING (sku, week_start) LEFT JOIN cur USING (sku)
), promo AS (
  SELECT DISTINCT upper(trim(sku)) AS sku,
         CAST(unnest(generate_series(CAST(date_trunc('week', starts_on) AS DATE), CAST(date_trunc('week', ends_on) AS DATE),
                                     INTERVAL 7 DAY)) AS DATE) AS week_start
  FROM promotions WHERE ends_on IS NOT NULL AND ends_on >= starts_on
), cat_week AS (
  SELECT category, week_start, sum(units) AS cu FROM hist GROUP BY 1, 2
), cat_mean AS (
  SELECT category, sum(cu) / 105.0e0 AS cm FROM cat_week
  WHERE week_start BETWEEN DATE '2024-01-01' AND DATE '2025-12-29' GROUP BY 1
)
SELECT h.sku, h.week_start, h.units,
       lag(h.units) OVER w AS lag1,
       avg(h.units) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS trail4,
       CASE WHEN h.pos_units <> 0 THEN CAST(h.pos_rev AS DOUBLE) / CAST(h.pos_units AS DOUBLE) END AS mean_price,
       CASE WHEN h.promo_known > 0 THEN CAST(h.promo_lines AS DOUBLE) / h.promo_known END AS promoted_share,
       p.sku IS NOT NULL AS promo_active,
       CASE WHEN cm.cm <> 0 THEN cw.cu / cm.cm END AS seasonal_index
FROM hist h
LEFT JOIN promo p ON p.sku = h.sku AND p.week_start = h.week_start
LEFT JOIN cat_week cw ON cw.category = h.category AND cw.week_start = h.week_start
LEFT JOIN cat_mean cm ON cm.category = h.category
WINDOW w AS (PARTITION BY h.sku ORDER BY h.week_start)
), c AS (SELECT f.*, cur.category FROM f LEFT JOIN (SELECT * FROM (SELECT upper(trim(sku)) AS sku, category, product_group, unit_cost,
         row_number() OVER (PARTITION BY upper(trim(sku)) ORDER BY updated_at DESC) AS rn FROM products) WHERE rn = 1) cur USING (sku)),
long AS (
  SELECT category, 0 AS driver_ord, 'Recent demand' AS driver, CAST(units AS DOUBLE) AS y, CAST(lag1 AS DOUBLE) AS x FROM c
  UNION ALL SELECT category, 1, 'Promotion', CAST(units AS DOUBLE), promoted_share FROM c
  UNION ALL SELECT category, 2, 'Price', CAST(units AS DOUBLE), mean_price FROM c
  UNION ALL SELECT category, 3, 'Seasonality', CAST(units AS DOUBLE), seasonal_index FROM c
), g AS (
  SELECT category, driver_ord, driver, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n,
         covar_pop(y, x) AS cov, var_pop(x) FILTER (WHERE y IS NOT NULL) AS vx, var_pop(y) FILTER (WHERE x IS NOT NULL) AS vy
  FROM long GROUP BY 1, 2, 3
)
SELECT category, CAST(driver_ord AS INTEGER) AS driver_ord, driver,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN 100.0e0 * abs(cov / sqrt(vx * vy)) END AS strength
FROM g
