-- Reason and implementation risk of each range action.
SELECT cluster, strategy, product_group, action,
       CASE action WHEN 'Expand' THEN 'Contribution and productivity indicate under-allocation.'
                   WHEN 'Retain' THEN 'Balanced contribution and an important category role.'
                   WHEN 'Reduce' THEN 'Space exceeds demand or profit productivity.'
                   ELSE 'Slow movement, duplication or weak cluster relevance.' END AS reason,
       CASE action WHEN 'Expand' THEN 'Availability and replenishment capacity'
                   WHEN 'Retain' THEN 'Monitor substitution and service level'
                   WHEN 'Reduce' THEN 'Customer choice and supplier commitments'
                   ELSE 'Delist cost and customer substitution' END AS risk
FROM (WITH m AS (WITH lines AS (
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
s(strategy) AS (VALUES ('balanced'), ('growth'), ('margin'), ('recovery')),
a AS (
  SELECT m.cluster, s.strategy, m.ord, m.product_group,
         CASE WHEN s.strategy = 'recovery' AND cover_weeks >= 9 THEN 'Review'
              WHEN s.strategy = 'margin' AND profit_share - space_share >= 4 THEN 'Expand'
              WHEN s.strategy = 'growth' AND sales_share - space_share >= 3 THEN 'Expand'
              WHEN cover_weeks >= 12 OR (sales_share < space_share AND profit_share < space_share) THEN 'Review'
              WHEN sales_share - space_share >= 4 OR profit_share - space_share >= 5 THEN 'Expand'
              WHEN space_share - sales_share >= 4 THEN 'Reduce'
              ELSE 'Retain' END AS action, m.space_share
  FROM m CROSS JOIN s
)
SELECT cluster, strategy, ord, product_group, action,
       CASE action WHEN 'Expand' THEN 'good' WHEN 'Retain' THEN 'neutral' WHEN 'Reduce' THEN 'warn' ELSE 'bad' END AS severity
FROM a
) a
