-- Each transfer out paired with the earliest transfer in of the same reference.
WITH wh AS (SELECT DISTINCT source_code, code FROM code_map WHERE system = 'WMS' AND field = 'warehouse'),
m AS (
  SELECT DISTINCT movement_id, upper(trim(sku)) AS sku, trim(warehouse) AS src, ts, kind, units, ref
  FROM stock_movements
), mm AS (SELECT m.*, wh.code AS warehouse FROM m LEFT JOIN wh ON wh.source_code = m.src WHERE ref IS NOT NULL),
o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ref ORDER BY ts, movement_id) AS rn
                     FROM mm WHERE kind = 'transfer_out') WHERE rn = 1),
i AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ref ORDER BY ts, movement_id) AS rn
                     FROM mm WHERE kind = 'transfer_in') WHERE rn = 1)
SELECT o.ref, o.sku, o.warehouse AS from_warehouse, i.warehouse AS to_warehouse, o.units AS out_units,
       i.units AS in_units, o.ts AS out_ts, i.ts AS in_ts,
       CASE WHEN i.ref IS NOT NULL THEN date_diff('microsecond', o.ts, i.ts) / 3600000000.0e0 END AS transit_hours,
       i.ref IS NOT NULL AS arrived, coalesce(i.ref IS NOT NULL AND i.units < o.units, false) AS short,
       i.ref IS NULL AND o.ts < TIMESTAMP '2025-12-18' AS overdue
FROM o LEFT JOIN i ON i.ref = o.ref
