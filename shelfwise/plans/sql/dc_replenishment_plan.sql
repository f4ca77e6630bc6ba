-- Replenishment plan per SKU and distribution centre: demand of the centre's stores, the centre's own sellable WMS stock.
WITH lines AS (
  SELECT DISTINCT line_id, upper(trim(store_code)) AS store_code, upper(trim(sku)) AS sku, sold_at, units FROM pos_lines
), valid AS (
  SELECT * FROM lines
  WHERE sku IN (SELECT upper(trim(sku)) FROM products WHERE sku IS NOT NULL)
    AND store_code IN (SELECT upper(trim(store_code)) FROM stores)
    AND units IS NOT NULL AND sold_at >= TIMESTAMP '2024-01-01' AND sold_at < TIMESTAMP '2026-01-01'
), dcl AS (
  SELECT v.*, s.dc_code AS dc FROM valid v JOIN (SELECT upper(trim(store_code)) AS store_code, dc_code FROM stores) s USING (store_code)
  WHERE v.sold_at >= TIMESTAMP '2025-10-09' AND v.sold_at < TIMESTAMP '2026-01-01'
), buckets AS (
  SELECT sku, dc, CAST(floor((date_diff('microsecond', sold_at, TIMESTAMP '2026-01-01') - 1) / 604800000000) AS BIGINT) AS b, sum(units) AS t
  FROM dcl GROUP BY 1, 2, 3
), tot AS (SELECT sku, dc, CAST(sum(t) AS DOUBLE) AS total FROM buckets GROUP BY 1, 2),
err AS (
  SELECT tot.sku, tot.dc, greatest(tot.total / 84.0e0, 0.0e0) AS daily,
         CASE WHEN tot.total / 12.0e0 > 0
              THEN sum(abs(coalesce(CAST(bk.t AS DOUBLE), 0.0e0) - tot.total / 12.0e0) / (tot.total / 12.0e0)) / 12.0e0
              ELSE 0.0e0 END AS error
  FROM tot CROSS JOIN range(12) r(b) LEFT JOIN buckets bk ON bk.sku = tot.sku AND bk.dc = tot.dc AND bk.b = r.b
  GROUP BY tot.sku, tot.dc, tot.total
), std AS (
  SELECT DISTINCT record_id, upper(trim(system)) AS system, upper(trim(sku)) AS sku, trim(warehouse) AS wh,
         trim(status) AS st, ts, units FROM stock_snapshots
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
), stock AS (
  SELECT sku, warehouse_code AS dc, sum(units) AS stock FROM aligned WHERE system = 'WMS' AND status_code = 'Sellable' GROUP BY 1, 2
), inv AS (
  SELECT coalesce(e.sku, s.sku) AS sku, coalesce(e.dc, s.dc) AS dc, CAST(coalesce(s.stock, 0) AS BIGINT) AS stock,
         coalesce(e.daily, 0.0e0) AS daily, coalesce(e.error, 0.0e0) AS error, e.sku IS NOT NULL AS sold
  FROM err e FULL OUTER JOIN stock s ON s.sku = e.sku AND s.dc = e.dc
), kept AS (
  SELECT *, daily * 1.0e0 AS adj FROM inv
  WHERE (sold OR stock > 0) AND sku IN (SELECT upper(trim(sku)) FROM products WHERE sku IS NOT NULL)
), p AS (
  SELECT sku, dc, stock, daily, error, adj, CAST(floor(adj * 30 + 0.5e0) AS BIGINT) AS forecast,
         CAST(floor(adj * 7 + 0.5e0) AS BIGINT) AS lead_demand,
         CAST(floor(adj * error * 1.65e0 * sqrt(7.0e0) + 0.5e0) AS BIGINT) AS safety,
         CASE WHEN adj <> 0 THEN greatest(0, CAST(floor(stock / adj + 0.5e0) AS BIGINT)) END AS cover_days
  FROM kept
), q AS (
  SELECT *, lead_demand + safety AS reorder_point, greatest(0, forecast + safety - stock) AS order_qty,
         CASE WHEN stock < lead_demand + safety THEN 'High'
              WHEN (adj = 0 AND stock > 0) OR cover_days > 1.5e0 * 30 THEN 'Excess' ELSE 'Controlled' END AS risk
  FROM p
)
SELECT sku, dc, stock, daily, error, forecast, safety, reorder_point, order_qty, cover_days, risk,
       CASE WHEN risk = 'High' THEN 'Reorder' WHEN risk = 'Excess' THEN 'Reduce future purchases'
            WHEN error > 0.2e0 THEN 'Review forecast' WHEN cover_days < 2 * 7 THEN 'Monitor' ELSE 'Hold' END AS action
FROM q
