-- Warehouse stock per SKU and warehouse: the last count (by time, then id) plus the movements after it.
WITH wh AS (SELECT DISTINCT source_code, code FROM code_map WHERE system = 'WMS' AND field = 'warehouse'),
m AS (
  SELECT DISTINCT movement_id, upper(trim(sku)) AS sku, wh.code AS warehouse, ts, kind, units
  FROM stock_movements JOIN wh ON wh.source_code = trim(stock_movements.warehouse) WHERE units IS NOT NULL
), lc AS (
  SELECT sku, warehouse, arg_max(ts, (ts, movement_id)) AS cts, arg_max(movement_id, (ts, movement_id)) AS cid,
         arg_max(units, (ts, movement_id)) AS cunits
  FROM m WHERE kind = 'count' GROUP BY 1, 2
)
SELECT m.sku, m.warehouse,
       CAST(coalesce(max(lc.cunits), 0) + coalesce(sum(CASE WHEN lc.cts IS NULL OR (m.ts, m.movement_id) > (lc.cts, lc.cid)
         THEN CASE m.kind WHEN 'receipt' THEN m.units WHEN 'transfer_in' THEN m.units WHEN 'dispatch' THEN -m.units
                          WHEN 'transfer_out' THEN -m.units WHEN 'adjustment' THEN m.units ELSE 0 END END), 0) AS BIGINT) AS level,
       max(m.ts) AS last_ts, CAST(count(*) AS BIGINT) AS movements
FROM m LEFT JOIN lc ON lc.sku = m.sku AND lc.warehouse = m.warehouse
GROUP BY 1, 2
