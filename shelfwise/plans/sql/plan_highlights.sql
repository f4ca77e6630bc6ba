-- First High SKU, first Hold SKU (else the first SKU) and first Excess SKU of the default plan.
WITH plan AS (WITH lines AS (
  SELECT DISTINCT line_id, upper(trim(store_code)) AS store_code, upper(trim(sku)) AS sku, sold_at, units
  FROM pos_lines
), valid AS (
  SELECT * FROM lines
  WHERE sku IN (SELECT upper(trim(sku)) FROM products WHERE sku IS NOT NULL)
    AND store_code IN (SELECT upper(trim(store_code)) FROM stores)
    AND units IS NOT NULL
    AND sold_at >= TIMESTAMP '2024-01-01' AND sold_at < TIMESTAMP '2026-01-01'
), cur AS (
  SELECT sku, category FROM (
    SELECT upper(trim(sku)) AS sku, category,
           row_number() OVER (PARTITION BY upper(trim(sku)) ORDER BY updated_at DESC) AS rn
    FROM products) WHERE rn = 1
), buckets AS (
  SELECT sku, CAST(floor((date_diff('microsecond', sold_at, TIMESTAMP '2026-01-01') - 1) / 604800000000) AS BIGINT) AS b,
         sum(units) AS t
  FROM valid WHERE sold_at >= TIMESTAMP '2025-10-09' AND sold_at < TIMESTAMP '2026-01-01'
  GROUP BY 1, 2
), tot AS (
  SELECT sku, CAST(sum(t) AS DOUBLE) AS total FROM buckets GROUP BY sku
), err AS (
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
  SELECT s.*, w.code AS warehouse_code, t.code AS status_code
  FROM std s
  LEFT JOIN cm w ON w.field = 'warehouse' AND w.system = s.system AND w.source_code = s.wh
  LEFT JOIN cm t ON t.field = 'status' AND t.system = s.system AND t.source_code = s.st
), aligned AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY system, sku, warehouse_code ORDER BY ts DESC, record_id DESC) AS rn
    FROM mapped
    WHERE warehouse_code IS NOT NULL AND status_code IS NOT NULL AND system IN ('ERP', 'WMS', 'OMS')
      AND units IS NOT NULL AND ts < TIMESTAMP '2026-01-01') WHERE rn = 1
), stock AS (
  SELECT sku, sum(units) AS stock FROM aligned WHERE system = 'WMS' AND status_code = 'Sellable' GROUP BY sku
), inv AS (
  SELECT c.sku, c.category, CAST(coalesce(s.stock, 0) AS BIGINT) AS stock,
         coalesce(e.daily, 0.0e0) AS daily, coalesce(e.error, 0.0e0) AS error
  FROM cur c LEFT JOIN err e USING (sku) LEFT JOIN stock s USING (sku)
), calc AS (
  SELECT *, daily * 1.0e0 AS adj FROM inv
), p AS (
  SELECT sku, category, stock, daily, error, (error + 0.0e0) * 100 AS error_pct,
         CAST(floor(adj * 30 + 0.5e0) AS BIGINT) AS forecast,
         CAST(floor(adj * 7 + 0.5e0) AS BIGINT) AS lead_demand,
         CAST(floor(adj * error * 1.65e0 * sqrt(7.0e0) + 0.5e0) AS BIGINT) AS safety,
         CASE WHEN adj <> 0 THEN greatest(0, CAST(floor(stock / adj + 0.5e0) AS BIGINT)) END AS cover_days,
         adj
  FROM calc
), q AS (
  SELECT *, lead_demand + safety AS reorder_point, greatest(0, forecast + safety - stock) AS order_qty,
         CASE WHEN stock < lead_demand + safety THEN 'High'
              WHEN (adj = 0 AND stock > 0) OR cover_days > 1.5e0 * 30 THEN 'Excess'
              ELSE 'Controlled' END AS risk
  FROM p
)
SELECT sku, category, stock, daily, error, error_pct, forecast, lead_demand, safety, reorder_point, order_qty,
       cover_days, risk,
       CASE WHEN risk = 'High' THEN 'Reorder'
            WHEN risk = 'Excess' THEN 'Reduce future purchases'
            WHEN error > 0.2e0 THEN 'Review forecast'
            WHEN cover_days < 2 * 7 THEN 'Monitor'
            ELSE 'Hold' END AS action
FROM q
),
hi AS (SELECT sku, risk, action FROM plan WHERE risk = 'High' ORDER BY sku LIMIT 1),
ho AS (SELECT sku, risk, action FROM plan WHERE action = 'Hold' ORDER BY sku LIMIT 1),
fi AS (SELECT sku, risk, action FROM plan ORDER BY sku LIMIT 1),
ex AS (SELECT sku, risk, action FROM plan WHERE risk = 'Excess' ORDER BY sku LIMIT 1)
SELECT 'high' AS kind, (SELECT sku FROM hi) AS sku, (SELECT risk FROM hi) AS risk, (SELECT action FROM hi) AS action, false AS fallback
UNION ALL
SELECT 'stable', coalesce((SELECT sku FROM ho), (SELECT sku FROM fi)),
       CASE WHEN (SELECT count(*) FROM ho) > 0 THEN (SELECT risk FROM ho) ELSE (SELECT risk FROM fi) END,
       CASE WHEN (SELECT count(*) FROM ho) > 0 THEN (SELECT action FROM ho) ELSE (SELECT action FROM fi) END,
       (SELECT count(*) FROM ho) = 0
UNION ALL
SELECT 'excess', (SELECT sku FROM ex), (SELECT risk FROM ex), (SELECT action FROM ex), (SELECT count(*) FROM ex) = 0
