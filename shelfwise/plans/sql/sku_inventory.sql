-- SKU inventory: daily demand and bucket error over the 84 days before 2026-01-01, and sellable WMS stock.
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
SELECT c.sku, c.product, c.category, CAST(coalesce(s.stock, 0) AS BIGINT) AS stock,
       coalesce(e.daily, 0.0e0) AS daily, coalesce(e.error, 0.0e0) AS error
FROM cur c LEFT JOIN err e USING (sku) LEFT JOIN stock s USING (sku)
