-- Latest mapped stock record at the default cut-off per system, SKU and warehouse.
WITH std AS (
  SELECT DISTINCT record_id, upper(trim(system)) AS system, upper(trim(sku)) AS sku, warehouse, status, ts, units, received_at
  FROM stock_snapshots
), cm AS (SELECT DISTINCT system, field, source_code, code FROM code_map),
mapped AS (
  SELECT s.record_id, s.system, s.sku, w.code AS warehouse_code, t.code AS status_code, s.ts, s.units, s.received_at,
         (w.code IS NOT NULL AND t.code IS NOT NULL AND s.system IN ('ERP', 'WMS', 'OMS')) AS mapped
  FROM std s
  LEFT JOIN cm w ON w.field = 'warehouse' AND w.system = s.system AND w.source_code = trim(s.warehouse)
  LEFT JOIN cm t ON t.field = 'status' AND t.system = s.system AND t.source_code = trim(s.status)
), aligned AS (
  SELECT system, sku, warehouse_code AS warehouse, record_id, ts, units, status_code AS status FROM (
    SELECT *, row_number() OVER (PARTITION BY system, sku, warehouse_code ORDER BY ts DESC, record_id DESC) AS rn
    FROM mapped WHERE mapped AND units IS NOT NULL AND ts <= TIMESTAMP '2025-12-31 23:59:59.999999') WHERE rn = 1
)
SELECT * FROM aligned
