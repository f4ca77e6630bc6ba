-- Scenario demand per category (and all) and horizon from the last 30 days of units.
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
  SELECT c.category, CAST(coalesce(sum(v.units), 0) AS BIGINT) AS base_demand
  FROM (SELECT DISTINCT category FROM cur) c
  LEFT JOIN (SELECT v.units, cur.category FROM valid v JOIN cur USING (sku)
             WHERE v.sold_at >= TIMESTAMP '2025-12-02' AND v.sold_at < TIMESTAMP '2026-01-01') v
    ON v.category = c.category
  GROUP BY c.category
), base AS (
  SELECT * FROM per UNION ALL SELECT 'all', CAST(coalesce(sum(base_demand), 0) AS BIGINT) FROM per
), sc(scenario, factor) AS (VALUES ('base', 1.0e0), ('promotion', 1.18e0), ('slowdown', 0.88e0)),
hz(horizon) AS (VALUES (30), (60), (90))
SELECT category, scenario, CAST(horizon AS INTEGER) AS horizon, base_demand,
       CAST(floor(base_demand * (horizon / 30) * factor + 0.5e0) AS BIGINT) AS demand
FROM base CROSS JOIN sc CROSS JOIN hz
