-- Replenishment KPIs for every category (and all), horizon, service level, lead time and scenario.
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
), buckets AS (
  SELECT sku, CAST(floor((date_diff('microsecond', sold_at, TIMESTAMP '2026-01-01') - 1) / 604800000000) AS BIGINT) AS b,
         sum(units) AS t
  FROM valid WHERE sold_at >= TIMESTAMP '2025-10-09' AND sold_at < TIMESTAMP '2026-01-01' GROUP BY 1, 2
), tot AS (SELECT sku, CAST(sum(t) AS DOUBLE) AS total FROM buckets GROUP BY sku),
err AS (
  SELECT tot.sku, greatest(tot.total / 84.0e0, 0.0e0) AS daily,
         CASE WHEN tot.total / 12.0e0 > 0
              THEN sum(abs(coalesce(CAST(bk.t AS DOUBLE), 0.0e0) - tot.total / 12.0e0) / (tot.total / 12.0e0)) / 12.0e0
              ELSE 0.0e0 END AS error
  FROM tot CROSS JOIN range(12) r(b) LEFT JOIN buckets bk ON bk.sku = tot.sku AND bk.b = r.b
  GROUP BY tot.sku, tot.total
), std AS (
  SELECT DISTINCT record_id, upper(trim(system)) AS system, upper(trim(sku)) AS sku, trim(warehouse) AS wh,
         trim(status) AS st, ts, units
  FROM stock_snapshots
), cm AS (SELECT DISTINCT system, field, source_code, code FROM code_map),
mapped AS (
  SELECT s.*, w.code AS warehouse_code, t.code AS status_code FROM std s
  LEFT JOIN cm w ON w.field = 'warehouse' AND w.system = s.system AND w.source_code = s.wh
  LEFT JOIN cm t ON t.field = 'status' AND t.system = s.system AND t.source_code = s.st
), aligned AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY system, sku, warehouse_code ORDER BY ts DESC, record_id DESC) AS rn
    FROM mapped WHERE warehouse_code IS NOT NULL AND status_code IS NOT NULL AND system IN ('ERP', 'WMS', 'OMS')
      AND units IS NOT NULL AND ts < TIMESTAMP '2026-01-01') WHERE rn = 1
), stock AS (SELECT sku, sum(units) AS stock FROM aligned WHERE system = 'WMS' AND status_code = 'Sellable' GROUP BY sku)
, inv AS (
  SELECT c.sku, c.category, CAST(coalesce(s.stock, 0) AS BIGINT) AS stock,
         coalesce(e.daily, 0.0e0) AS daily, coalesce(e.error, 0.0e0) AS error
  FROM cur c LEFT JOIN err e USING (sku) LEFT JOIN stock s USING (sku)
), params AS (
  SELECT * FROM (VALUES (30), (60), (90)) h(horizon)
  CROSS JOIN (VALUES (90, 1.28e0), (95, 1.65e0), (98, 2.05e0)) sv(service, z)
  CROSS JOIN (VALUES (3), (7), (14), (21)) l(lead)
  CROSS JOIN (VALUES ('base', 1.0e0, 0.0e0), ('promotion', 1.18e0, 0.025e0), ('slowdown', 0.88e0, 0.015e0)) sc(scenario, factor, error_add)
), cats AS (SELECT DISTINCT category FROM products UNION SELECT 'all'),
x AS (
  SELECT k.category, p.horizon, p.service, p.lead, p.scenario, i.stock, i.daily * p.factor AS adj, i.error, p.z
  FROM inv i CROSS JOIN params p JOIN cats k ON k.category = 'all' OR k.category = i.category
), y AS (
  SELECT *, CAST(floor(adj * horizon + 0.5e0) AS BIGINT) AS forecast, CAST(floor(adj * lead + 0.5e0) AS BIGINT) AS lead_demand,
         CAST(floor(adj * error * z * sqrt(CAST(lead AS DOUBLE)) + 0.5e0) AS BIGINT) AS safety,
         CASE WHEN adj <> 0 THEN greatest(0, CAST(floor(stock / adj + 0.5e0) AS BIGINT)) END AS cover_days
  FROM x
), z AS (
  SELECT *, greatest(0, forecast + safety - stock) AS order_qty,
         CASE WHEN stock < lead_demand + safety THEN 'High'
              WHEN (adj = 0 AND stock > 0) OR cover_days > 1.5e0 * horizon THEN 'Excess' ELSE 'Controlled' END AS risk
  FROM y
), agg AS (
  SELECT category, horizon, service, lead, scenario, sum(safety) AS total_safety, sum(order_qty) AS total_order,
         sum(greatest(0, stock - forecast)) FILTER (WHERE risk = 'Excess') AS excess_units,
         count(*) FILTER (WHERE risk = 'High') AS high_risk, floor(avg(cover_days) + 0.5e0) AS mean_cover, count(*) AS skus
  FROM z GROUP BY 1, 2, 3, 4, 5
)
SELECT k.category, CAST(p.horizon AS INTEGER) AS horizon, CAST(p.service AS INTEGER) AS service, CAST(p.lead AS INTEGER) AS lead,
       p.scenario, CAST(coalesce(a.total_safety, 0) AS BIGINT) AS total_safety, CAST(coalesce(a.total_order, 0) AS BIGINT) AS total_order,
       CAST(coalesce(a.excess_units, 0) AS BIGINT) AS excess_units, CAST(coalesce(a.high_risk, 0) AS BIGINT) AS high_risk,
       CAST(a.mean_cover AS BIGINT) AS mean_cover, CAST(coalesce(a.skus, 0) AS BIGINT) AS skus
FROM cats k CROSS JOIN params p
LEFT JOIN agg a ON a.category = k.category AND a.horizon = p.horizon AND a.service = p.service AND a.lead = p.lead
  AND a.scenario = p.scenario
