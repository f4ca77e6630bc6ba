-- Product-group sales mix per store mission (by store format rule) against the estate, 2025.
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
),
ms AS (SELECT store_code, CASE store_format WHEN 'city centre' THEN 'urban' WHEN 'travel hub' THEN 'urban'
                                WHEN 'suburban' THEN 'family' WHEN 'retail park' THEN 'family' WHEN 'outlet' THEN 'value' END AS mission
       FROM stores),
per AS (
  SELECT ms.mission, cur.product_group, CAST(sum(v.revenue) AS DECIMAL(28,2)) AS revenue
  FROM v JOIN (SELECT * FROM (SELECT upper(trim(sku)) AS sku, category, product_group, unit_cost,
         row_number() OVER (PARTITION BY upper(trim(sku)) ORDER BY updated_at DESC) AS rn FROM products) WHERE rn = 1) cur USING (sku) JOIN ms USING (store_code)
  WHERE cur.product_group IS NOT NULL AND ms.mission IS NOT NULL
    AND v.sold_at >= TIMESTAMP '2025-01-01' AND v.sold_at < TIMESTAMP '2026-01-01'
  GROUP BY 1, 2
), m AS (
  SELECT *, 100.0e0 * CAST(revenue AS DOUBLE) / sum(CAST(revenue AS DOUBLE)) OVER (PARTITION BY mission) AS mix,
         100.0e0 * sum(CAST(revenue AS DOUBLE)) OVER (PARTITION BY product_group) / sum(CAST(revenue AS DOUBLE)) OVER () AS estate_mix
  FROM per
)
SELECT mission, product_group, revenue, mix, estate_mix, CASE WHEN estate_mix <> 0 THEN 100.0e0 * mix / estate_mix END AS mix_index
FROM m
