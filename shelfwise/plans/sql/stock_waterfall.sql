-- Opening count plus flows against the closing count per SKU and warehouse (Q4 2025).
WITH wh AS (SELECT DISTINCT source_code, code FROM code_map WHERE system = 'WMS' AND field = 'warehouse'),
m AS (
  SELECT DISTINCT movement_id, upper(trim(sku)) AS sku, trim(warehouse) AS src, ts, kind, units, ref
  FROM stock_movements
), mm AS (
  SELECT m.movement_id, m.sku, wh.code AS warehouse, m.ts, m.kind, coalesce(m.units, 0) AS units
  FROM m JOIN wh ON wh.source_code = m.src
), op AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sku, warehouse ORDER BY ts DESC, movement_id DESC) AS rn
                 FROM mm WHERE kind = 'count' AND ts < TIMESTAMP '2025-10-01') WHERE rn = 1
), ac AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sku, warehouse ORDER BY ts DESC, movement_id DESC) AS rn
                 FROM mm WHERE kind = 'count' AND ts >= TIMESTAMP '2025-10-01' AND ts < TIMESTAMP '2026-01-01') WHERE rn = 1
), f AS (
  SELECT op.sku, op.warehouse, op.units AS opening, ac.units AS actual,
         CAST(coalesce(sum(mm.units) FILTER (WHERE mm.kind = 'receipt'), 0) AS BIGINT) AS receipts,
         CAST(coalesce(sum(mm.units) FILTER (WHERE mm.kind = 'dispatch'), 0) AS BIGINT) AS sales,
         CAST(coalesce(sum(mm.units) FILTER (WHERE mm.kind = 'transfer_in'), 0)
              - coalesce(sum(mm.units) FILTER (WHERE mm.kind = 'transfer_out'), 0) AS BIGINT) AS movements,
         CAST(coalesce(sum(mm.units) FILTER (WHERE mm.kind = 'adjustment'), 0) AS BIGINT) AS adjustments
  FROM op JOIN ac USING (sku, warehouse)
  LEFT JOIN mm ON mm.sku = op.sku AND mm.warehouse = op.warehouse AND mm.ts > op.ts AND mm.ts < ac.ts
  GROUP BY 1, 2, 3, 4
)
SELECT sku, warehouse, opening, receipts, sales, movements, adjustments,
       opening + receipts - sales + movements + adjustments AS calculated, actual,
       opening + receipts - sales + movements + adjustments - actual AS unexplained
FROM f
