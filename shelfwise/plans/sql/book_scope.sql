-- The whole exception book with the scope columns.
SELECT exception_id, sku, warehouse, exc_type, status, variance, value, age, resolved, priority, action FROM (WITH reg AS (WITH u AS (SELECT DISTINCT * FROM exception_updates),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY exception_id ORDER BY seq DESC) AS rn FROM u) WHERE rn = 1
), agg AS (
  SELECT exception_id,
         arg_max(value, seq) FILTER (WHERE value IS NOT NULL) AS last_value,
         arg_max(root_cause, seq) FILTER (WHERE root_cause IS NOT NULL) AS root_cause,
         arg_max(action, seq) FILTER (WHERE action IS NOT NULL) AS action,
         count(DISTINCT seq) AS updates,
         count(DISTINCT seq) FILTER (WHERE state = 'reopened') AS reopen_count
  FROM u GROUP BY exception_id
)
SELECT c.exception_id, c.sku, c.warehouse, c.exc_type, c.opened_on, c.state, c.closed_on,
       coalesce(c.value, a.last_value) AS value, a.root_cause, a.action,
       CAST(a.updates AS BIGINT) AS updates, CAST(a.reopen_count AS BIGINT) AS reopen_count
FROM cur c JOIN agg a USING (exception_id)
), exc AS (WITH std AS (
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
      AND units IS NOT NULL AND ts <= TIMESTAMP '2025-12-31 23:59:59.999999') WHERE rn = 1
), cur AS (
  SELECT sku, unit_cost FROM (
    SELECT upper(trim(sku)) AS sku, unit_cost,
           row_number() OVER (PARTITION BY upper(trim(sku)) ORDER BY updated_at DESC) AS rn
    FROM products) WHERE rn = 1
), m AS (
  SELECT sku, warehouse_code AS warehouse,
         CAST(coalesce(max(units) FILTER (WHERE system = 'ERP'), 0) AS BIGINT) AS erp,
         CAST(coalesce(max(units) FILTER (WHERE system = 'WMS'), 0) AS BIGINT) AS wms,
         CAST(coalesce(max(units) FILTER (WHERE system = 'OMS'), 0) AS BIGINT) AS oms,
         coalesce(max(status_code) FILTER (WHERE system = 'WMS'), max(status_code) FILTER (WHERE system = 'ERP')) AS status
  FROM aligned GROUP BY 1, 2
), c AS (
  SELECT m.*, erp - wms AS variance, coalesce(cur.unit_cost, 0.0e0) AS unit_cost,
         CASE WHEN erp - wms = 0 AND oms > 0 THEN 'Allocation pending'
              WHEN erp - wms = 0 THEN NULL
              WHEN status = 'Sellable' AND wms = 0 THEN 'Status mismatch'
              WHEN status = 'In transit' THEN 'Delayed movement'
              WHEN status = 'Blocked' THEN 'Integration defect'
              ELSE 'Count variance' END AS exc_type
  FROM m LEFT JOIN cur USING (sku)
)
SELECT sku, warehouse, erp, wms, oms, greatest(0, wms - oms) AS available, variance,
       abs(variance) * unit_cost AS value, status, exc_type,
       CASE exc_type WHEN 'Delayed movement' THEN 'Transfer receipt not posted'
                     WHEN 'Status mismatch' THEN 'WMS status not synchronised'
                     WHEN 'Allocation pending' THEN 'Order cancellation not released'
                     WHEN 'Count variance' THEN 'Count tolerance difference'
                     WHEN 'Integration defect' THEN 'Repeated interface rejection' END AS root_cause,
       CASE exc_type WHEN 'Delayed movement' THEN 'Complete pending movement'
                     WHEN 'Status mismatch' THEN 'Correct inventory status'
                     WHEN 'Allocation pending' THEN 'Release stale allocation'
                     WHEN 'Count variance' THEN 'Investigate physical count'
                     WHEN 'Integration defect' THEN 'Escalate integration defect' END AS action
FROM c WHERE exc_type IS NOT NULL
),
b AS (
  SELECT r.exception_id, r.sku, r.warehouse, r.exc_type, e.status,
         CAST(coalesce(e.erp, 0) AS BIGINT) AS erp, CAST(coalesce(e.wms, 0) AS BIGINT) AS wms,
         CAST(coalesce(e.oms, 0) AS BIGINT) AS oms, coalesce(r.value, 0.0e0) AS value,
         CAST(date_diff('day', r.opened_on, DATE '2026-01-01') AS INTEGER) AS age, r.state = 'resolved' AS resolved,
         r.action, count(*) OVER (PARTITION BY r.sku) AS occurrences
  FROM reg r LEFT JOIN exc e ON e.sku = r.sku AND e.warehouse = r.warehouse
), p AS (
  SELECT *, erp - wms AS variance,
         CASE WHEN value >= 300 THEN 'High' WHEN age >= 3 THEN 'Medium' ELSE 'Low' END AS priority FROM b
)
SELECT exception_id, sku, warehouse, exc_type, status, erp, wms, oms, variance, value, age, resolved, priority,
       CAST(occurrences AS BIGINT) AS occurrences,
       CAST(row_number() OVER (PARTITION BY priority ORDER BY occurrences DESC, value DESC, exception_id) AS BIGINT) AS priority_rank,
       action
FROM p
) b
