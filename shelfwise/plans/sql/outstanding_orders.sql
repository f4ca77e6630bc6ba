-- Purchase orders still to be delivered on 2026-01-01.
WITH versions AS (
  SELECT DISTINCT * FROM purchase_orders WHERE updated_at < TIMESTAMP '2026-01-01'
), current AS (
  SELECT order_id, arg_max(ref, version) AS ref, upper(trim(arg_max(sku, version))) AS sku,
         trim(arg_max(warehouse, version)) AS source, arg_max(ordered_on, version) AS ordered_on,
         arg_max(state, version) AS state, arg_max(units, version) FILTER (WHERE units IS NOT NULL) AS units,
         arg_max(due_on, version) FILTER (WHERE due_on IS NOT NULL) AS due_on
  FROM versions GROUP BY order_id
), receipts AS (
  SELECT ref, sum(coalesce(units, 0)) AS received, CAST(min(ts) AS DATE) AS arrived
  FROM (SELECT DISTINCT movement_id, ref, ts, units FROM stock_movements
        WHERE kind = 'receipt' AND ts < TIMESTAMP '2026-01-01')
  GROUP BY ref
), status AS (
  SELECT c.*, CAST(coalesce(r.received, 0) AS BIGINT) AS received, r.arrived FROM current c LEFT JOIN receipts r USING (ref)
)
SELECT order_id, ref, sku, m.code AS warehouse, ordered_on, due_on, units, received, units - received AS open_units,
       greatest(0, date_diff('day', due_on, DATE '2026-01-01')) * CASE WHEN due_on IS NOT NULL THEN 1 END AS overdue_days
FROM status LEFT JOIN (SELECT DISTINCT source_code, code FROM code_map WHERE system = 'ERP' AND field = 'warehouse') m
  ON m.source_code = status.source
WHERE state = 'open' AND units > received
