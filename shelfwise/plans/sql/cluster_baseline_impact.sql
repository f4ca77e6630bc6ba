-- Proposed cluster KPIs against fixed-ratio baselines.
WITH v AS (WITH lines AS (
  SELECT DISTINCT line_id, receipt_id, upper(trim(store_code)) AS store_code, upper(trim(sku)) AS sku,
         sold_at, units, revenue, cost, promoted, channel, loaded_at
  FROM pos_lines
)
SELECT * FROM lines
WHERE sku IN (SELECT upper(trim(sku)) FROM products WHERE sku IS NOT NULL)
  AND store_code IN (SELECT upper(trim(store_code)) FROM stores)
  AND units IS NOT NULL
  AND sold_at >= TIMESTAMP '2024-01-01' AND sold_at < TIMESTAMP '2026-01-01'
), st AS (SELECT store_code, store_format AS cluster FROM stores),
mt AS (WITH lines AS (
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
), st AS (SELECT store_code, store_format AS cluster FROM stores),
sales AS (
  SELECT st.cluster, cur.product_group, sum(v.revenue) AS sales, sum(v.revenue - v.cost) AS gp, sum(v.units) AS units
  FROM valid v JOIN cur USING (sku) JOIN st USING (store_code)
  WHERE cur.product_group IS NOT NULL AND v.sold_at >= TIMESTAMP '2025-01-01' AND v.sold_at < TIMESTAMP '2026-01-01'
  GROUP BY 1, 2
), shelf AS (
  SELECT DISTINCT store_code,
         CASE lower(trim(product_group)) WHEN 'premium' THEN 'Premium' WHEN 'core' THEN 'Core' WHEN 'value' THEN 'Value'
              WHEN 'family packs' THEN 'Family packs' WHEN 'travel sizes' THEN 'Travel sizes' END AS product_group,
         valid_from, shelf_metres
  FROM shelf_space WHERE valid_from <= DATE '2025-12-31'
), shelf_now AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY store_code, product_group
                   ORDER BY valid_from DESC, shelf_metres IS NOT NULL DESC, shelf_metres DESC) AS rn
                 FROM shelf WHERE product_group IS NOT NULL) WHERE rn = 1
), space AS (
  SELECT st.cluster, product_group, sum(coalesce(shelf_metres, 0.0e0)) AS shelf_metres
  FROM shelf_now JOIN st USING (store_code) GROUP BY 1, 2
), counts AS (
  SELECT store_code, sku, greatest(coalesce(on_hand, 0), 0) AS usable FROM (
    SELECT store_code, upper(trim(sku)) AS sku, on_hand,
           row_number() OVER (PARTITION BY store_code, upper(trim(sku)) ORDER BY counted_at DESC, on_hand DESC NULLS LAST) AS rn
    FROM store_stock) WHERE rn = 1
), stock AS (
  SELECT st.cluster, cur.product_group, sum(usable) AS stock
  FROM counts JOIN cur USING (sku) JOIN st USING (store_code) WHERE cur.product_group IS NOT NULL GROUP BY 1, 2
), f AS (
  SELECT coalesce(s.cluster, p.cluster) AS cluster, coalesce(s.product_group, p.product_group) AS product_group,
         CAST(coalesce(s.sales, 0) AS DECIMAL(28,2)) AS sales, CAST(coalesce(s.gp, 0) AS DECIMAL(28,2)) AS gp,
         coalesce(p.shelf_metres, 0.0e0) AS shelf_metres, coalesce(s.units, 0) AS units
  FROM sales s FULL OUTER JOIN space p ON p.cluster = s.cluster AND p.product_group = s.product_group
)
SELECT f.cluster,
       CAST(CASE f.product_group WHEN 'Premium' THEN 0 WHEN 'Core' THEN 1 WHEN 'Value' THEN 2 WHEN 'Family packs' THEN 3
            WHEN 'Travel sizes' THEN 4 END AS INTEGER) AS ord,
       f.product_group, f.sales, f.gp, f.shelf_metres,
       CASE WHEN sum(CAST(f.sales AS DOUBLE)) OVER w <> 0 THEN 100.0e0 * CAST(f.sales AS DOUBLE) / sum(CAST(f.sales AS DOUBLE)) OVER w END AS sales_share,
       CASE WHEN sum(CAST(f.gp AS DOUBLE)) OVER w <> 0 THEN 100.0e0 * CAST(f.gp AS DOUBLE) / sum(CAST(f.gp AS DOUBLE)) OVER w END AS profit_share,
       CASE WHEN sum(f.shelf_metres) OVER w <> 0 THEN 100.0e0 * f.shelf_metres / sum(f.shelf_metres) OVER w END AS space_share,
       CASE WHEN f.shelf_metres <> 0 THEN CAST(f.sales AS DOUBLE) / f.shelf_metres END AS sales_per_metre,
       CASE WHEN f.shelf_metres <> 0 THEN CAST(f.gp AS DOUBLE) / f.shelf_metres END AS gp_per_metre,
       CASE WHEN f.units > 0 THEN coalesce(k.stock, 0) / (f.units / 52.0e0) END AS cover_weeks
FROM f LEFT JOIN stock k ON k.cluster = f.cluster AND k.product_group = f.product_group
WINDOW w AS (PARTITION BY f.cluster)
),
fl AS (WITH lines AS (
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
),
stock_rows AS (
  SELECT store_code, sku, greatest(coalesce(on_hand, 0), 0) AS usable FROM (
    SELECT store_code, upper(trim(sku)) AS sku, on_hand,
           row_number() OVER (PARTITION BY store_code, upper(trim(sku)) ORDER BY counted_at DESC, on_hand DESC NULLS LAST) AS rn
    FROM store_stock) WHERE rn = 1
), gstock AS (
  SELECT st.cluster, sum(k.usable) AS stock, 0 AS units FROM stock_rows k JOIN (SELECT * FROM (SELECT upper(trim(sku)) AS sku, category, product_group, unit_cost,
         row_number() OVER (PARTITION BY upper(trim(sku)) ORDER BY updated_at DESC) AS rn FROM products) WHERE rn = 1) c USING (sku) JOIN st USING (store_code)
  WHERE c.product_group IS NOT NULL GROUP BY 1
), gunits AS (
  SELECT st.cluster, sum(v.units) AS units FROM v JOIN (SELECT * FROM (SELECT upper(trim(sku)) AS sku, category, product_group, unit_cost,
         row_number() OVER (PARTITION BY upper(trim(sku)) ORDER BY updated_at DESC) AS rn FROM products) WHERE rn = 1) c USING (sku) JOIN st USING (store_code)
  WHERE c.product_group IS NOT NULL AND v.sold_at >= TIMESTAMP '2025-01-01' AND v.sold_at < TIMESTAMP '2026-01-01' GROUP BY 1
), tot AS (
  SELECT cluster, CAST(sum(sales) AS DECIMAL(28,2)) AS sales, CAST(sum(gp) AS DECIMAL(28,2)) AS gp, sum(shelf_metres) AS shelf_metres
  FROM mt GROUP BY cluster
), review AS (
  SELECT st.cluster, count(DISTINCT v.sku) AS review FROM v JOIN st USING (store_code) JOIN fl ON fl.sku = v.sku AND fl.flagged
  WHERE v.sold_at >= TIMESTAMP '2025-01-01' AND v.sold_at < TIMESTAMP '2026-01-01' GROUP BY 1
), slow AS (
  SELECT st.cluster, sum(k.usable * coalesce(c.unit_cost, 0.0e0)) AS slow
  FROM stock_rows k JOIN st USING (store_code) JOIN fl ON fl.sku = k.sku AND fl.slow JOIN (SELECT * FROM (SELECT upper(trim(sku)) AS sku, category, product_group, unit_cost,
         row_number() OVER (PARTITION BY upper(trim(sku)) ORDER BY updated_at DESC) AS rn FROM products) WHERE rn = 1) c ON c.sku = k.sku GROUP BY 1
), roll AS (
  SELECT t.cluster, t.sales, t.gp, t.shelf_metres,
         CASE WHEN coalesce(u.units, 0) > 0 THEN coalesce(g.stock, 0) / (u.units / 52.0e0) END AS cover_weeks,
         CAST(coalesce(r.review, 0) AS BIGINT) AS review, coalesce(s.slow, 0.0e0) AS slow
  FROM tot t LEFT JOIN gstock g USING (cluster) LEFT JOIN gunits u USING (cluster) LEFT JOIN review r USING (cluster)
  LEFT JOIN slow s USING (cluster)
), kp AS (WITH v AS (WITH lines AS (
  SELECT DISTINCT line_id, receipt_id, upper(trim(store_code)) AS store_code, upper(trim(sku)) AS sku,
         sold_at, units, revenue, cost, promoted, channel, loaded_at
  FROM pos_lines
)
SELECT * FROM lines
WHERE sku IN (SELECT upper(trim(sku)) FROM products WHERE sku IS NOT NULL)
  AND store_code IN (SELECT upper(trim(store_code)) FROM stores)
  AND units IS NOT NULL
  AND sold_at >= TIMESTAMP '2024-01-01' AND sold_at < TIMESTAMP '2026-01-01'
), st AS (SELECT store_code, store_format AS cluster FROM stores),
mt AS (WITH lines AS (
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
), st AS (SELECT store_code, store_format AS cluster FROM stores),
sales AS (
  SELECT st.cluster, cur.product_group, sum(v.revenue) AS sales, sum(v.revenue - v.cost) AS gp, sum(v.units) AS units
  FROM valid v JOIN cur USING (sku) JOIN st USING (store_code)
  WHERE cur.product_group IS NOT NULL AND v.sold_at >= TIMESTAMP '2025-01-01' AND v.sold_at < TIMESTAMP '2026-01-01'
  GROUP BY 1, 2
), shelf AS (
  SELECT DISTINCT store_code,
         CASE lower(trim(product_group)) WHEN 'premium' THEN 'Premium' WHEN 'core' THEN 'Core' WHEN 'value' THEN 'Value'
              WHEN 'family packs' THEN 'Family packs' WHEN 'travel sizes' THEN 'Travel sizes' END AS product_group,
         valid_from, shelf_metres
  FROM shelf_space WHERE valid_from <= DATE '2025-12-31'
), shelf_now AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY store_code, product_group
                   ORDER BY valid_from DESC, shelf_metres IS NOT NULL DESC, shelf_metres DESC) AS rn
                 FROM shelf WHERE product_group IS NOT NULL) WHERE rn = 1
), space AS (
  SELECT st.cluster, product_group, sum(coalesce(shelf_metres, 0.0e0)) AS shelf_metres
  FROM shelf_now JOIN st USING (store_code) GROUP BY 1, 2
), counts AS (
  SELECT store_code, sku, greatest(coalesce(on_hand, 0), 0) AS usable FROM (
    SELECT store_code, upper(trim(sku)) AS sku, on_hand,
           row_number() OVER (PARTITION BY store_code, upper(trim(sku)) ORDER BY counted_at DESC, on_hand DESC NULLS LAST) AS rn
    FROM store_stock) WHERE rn = 1
), stock AS (
  SELECT st.cluster, cur.product_group, sum(usable) AS stock
  FROM counts JOIN cur USING (sku) JOIN st USING (store_code) WHERE cur.product_group IS NOT NULL GROUP BY 1, 2
), f AS (
  SELECT coalesce(s.cluster, p.cluster) AS cluster, coalesce(s.product_group, p.product_group) AS product_group,
         CAST(coalesce(s.sales, 0) AS DECIMAL(28,2)) AS sales, CAST(coalesce(s.gp, 0) AS DECIMAL(28,2)) AS gp,
         coalesce(p.shelf_metres, 0.0e0) AS shelf_metres, coalesce(s.units, 0) AS units
  FROM sales s FULL OUTER JOIN space p ON p.cluster = s.cluster AND p.product_group = s.product_group
)
SELECT f.cluster,
       CAST(CASE f.product_group WHEN 'Premium' THEN 0 WHEN 'Core' THEN 1 WHEN 'Value' THEN 2 WHEN 'Family packs' THEN 3
            WHEN 'Travel sizes' THEN 4 END AS INTEGER) AS ord,
       f.product_group, f.sales, f.gp, f.shelf_metres,
       CASE WHEN sum(CAST(f.sales AS DOUBLE)) OVER w <> 0 THEN 100.0e0 * CAST(f.sales AS DOUBLE) / sum(CAST(f.sales AS DOUBLE)) OVER w END AS sales_share,
       CASE WHEN sum(CAST(f.gp AS DOUBLE)) OVER w <> 0 THEN 100.0e0 * CAST(f.gp AS DOUBLE) / sum(CAST(f.gp AS DOUBLE)) OVER w END AS profit_share,
       CASE WHEN sum(f.shelf_metres) OVER w <> 0 THEN 100.0e0 * f.shelf_metres / sum(f.shelf_metres) OVER w END AS space_share,
       CASE WHEN f.shelf_metres <> 0 THEN CAST(f.sales AS DOUBLE) / f.shelf_metres END AS sales_per_metre,
       CASE WHEN f.shelf_metres <> 0 THEN CAST(f.gp AS DOUBLE) / f.shelf_metres END AS gp_per_metre,
       CASE WHEN f.units > 0 THEN coalesce(k.stock, 0) / (f.units / 52.0e0) END AS cover_weeks
FROM f LEFT JOIN stock k ON k.cluster = f.cluster AND k.product_group = f.product_group
WINDOW w AS (PARTITION BY f.cluster)
),
fl AS (WITH lines AS (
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
),
stock_rows AS (
  SELECT store_code, sku, greatest(coalesce(on_hand, 0), 0) AS usable FROM (
    SELECT store_code, upper(trim(sku)) AS sku, on_hand,
           row_number() OVER (PARTITION BY store_code, upper(trim(sku)) ORDER BY counted_at DESC, on_hand DESC NULLS LAST) AS rn
    FROM store_stock) WHERE rn = 1
), gstock AS (
  SELECT st.cluster, sum(k.usable) AS stock, 0 AS units FROM stock_rows k JOIN (SELECT * FROM (SELECT upper(trim(sku)) AS sku, category, product_group, unit_cost,
         row_number() OVER (PARTITION BY upper(trim(sku)) ORDER BY updated_at DESC) AS rn FROM products) WHERE rn = 1) c USING (sku) JOIN st USING (store_code)
  WHERE c.product_group IS NOT NULL GROUP BY 1
), gunits AS (
  SELECT st.cluster, sum(v.units) AS units FROM v JOIN (SELECT * FROM (SELECT upper(trim(sku)) AS sku, category, product_group, unit_cost,
         row_number() OVER (PARTITION BY upper(trim(sku)) ORDER BY updated_at DESC) AS rn FROM products) WHERE rn = 1) c USING (sku) JOIN st USING (store_code)
  WHERE c.product_group IS NOT NULL AND v.sold_at >= TIMESTAMP '2025-01-01' AND v.sold_at < TIMESTAMP '2026-01-01' GROUP BY 1
), tot AS (
  SELECT cluster, CAST(sum(sales) AS DECIMAL(28,2)) AS sales, CAST(sum(gp) AS DECIMAL(28,2)) AS gp, sum(shelf_metres) AS shelf_metres
  FROM mt GROUP BY cluster
), review AS (
  SELECT st.cluster, count(DISTINCT v.sku) AS review FROM v JOIN st USING (store_code) JOIN fl ON fl.sku = v.sku AND fl.flagged
  WHERE v.sold_at >= TIMESTAMP '2025-01-01' AND v.sold_at < TIMESTAMP '2026-01-01' GROUP BY 1
), slow AS (
  SELECT st.cluster, sum(k.usable * coalesce(c.unit_cost, 0.0e0)) AS slow
  FROM stock_rows k JOIN st USING (store_code) JOIN fl ON fl.sku = k.sku AND fl.slow JOIN (SELECT * FROM (SELECT upper(trim(sku)) AS sku, category, product_group, unit_cost,
         row_number() OVER (PARTITION BY upper(trim(sku)) ORDER BY updated_at DESC) AS rn FROM products) WHERE rn = 1) c ON c.sku = k.sku GROUP BY 1
), roll AS (
  SELECT t.cluster, t.sales, t.gp, t.shelf_metres,
         CASE WHEN coalesce(u.units, 0) > 0 THEN coalesce(g.stock, 0) / (u.units / 52.0e0) END AS cover_weeks,
         CAST(coalesce(r.review, 0) AS BIGINT) AS review, coalesce(s.slow, 0.0e0) AS slow
  FROM tot t LEFT JOIN gstock g USING (cluster) LEFT JOIN gunits u USING (cluster) LEFT JOIN review r USING (cluster)
  LEFT JOIN slow s USING (cluster)
), sg(strategy, m_sales, m_gp, m_cover, review_add, m_slow) AS (
  VALUES ('balanced', 1.0e0, 1.0e0, 1.0e0, 0, 1.0e0), ('growth', 1.026e0, 1.018e0, 1.045e0, -1, 1.025e0),
         ('margin', 0.998e0, 1.032e0, 0.985e0, 2, 0.965e0), ('recovery', 0.991e0, 1.008e0, 0.905e0, 4, 0.875e0)),
k AS (SELECT r.cluster, sg.strategy, CAST(r.sales AS DOUBLE) * m_sales AS sales, CAST(r.gp AS DOUBLE) * m_gp AS gp,
             r.cover_weeks * m_cover AS cover_weeks, r.slow * m_slow AS slow, r.shelf_metres, r.review + review_add AS review
      FROM roll r CROSS JOIN sg)
SELECT cluster, strategy, sales, gp, cover_weeks, slow, CASE WHEN sales <> 0 THEN gp / sales * 100 END AS margin_pct,
       CASE WHEN shelf_metres <> 0 THEN sales / shelf_metres END AS sales_per_metre,
       CASE WHEN shelf_metres <> 0 THEN gp / shelf_metres END AS gp_per_metre,
       CAST(greatest(0, review) AS BIGINT) AS review
FROM k
),
b AS (SELECT cluster, CAST(sales AS DOUBLE) / 1.056e0 AS bs, CAST(gp AS DOUBLE) / 1.097e0 AS bg, slow / 0.743e0 AS bsl,
             CASE WHEN shelf_metres <> 0 THEN (CAST(sales AS DOUBLE) / 1.056e0) / shelf_metres END AS bspm FROM roll),
long AS (
  SELECT kp.cluster, kp.strategy, 'sales' AS measure, b.bs AS baseline, kp.sales AS proposed FROM kp JOIN b USING (cluster)
  UNION ALL SELECT kp.cluster, kp.strategy, 'gp', b.bg, kp.gp FROM kp JOIN b USING (cluster)
  UNION ALL SELECT kp.cluster, kp.strategy, 'sales_per_metre', b.bspm, kp.sales_per_metre FROM kp JOIN b USING (cluster)
  UNION ALL SELECT kp.cluster, kp.strategy, 'slow', b.bsl, kp.slow FROM kp JOIN b USING (cluster)
)
SELECT *, CASE WHEN baseline <> 0 THEN (proposed / baseline - 1) * 100 END AS change_pct FROM long
