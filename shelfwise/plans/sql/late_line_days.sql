-- Till lines loaded over seven days after their sale, per sale day.
WITH valid AS (
  SELECT DISTINCT line_id, receipt_id, upper(trim(store_code)) AS store_code, upper(trim(sku)) AS sku, sold_at, units,
         revenue, loaded_at
  FROM pos_lines
  WHERE upper(trim(sku)) IN (SELECT upper(trim(sku)) FROM products WHERE sku IS NOT NULL)
    AND upper(trim(store_code)) IN (SELECT upper(trim(store_code)) FROM stores)
    AND units IS NOT NULL AND sold_at >= TIMESTAMP '2024-01-01' AND sold_at < TIMESTAMP '2026-01-01'
)
SELECT CAST(sold_at AS DATE) AS sale_day, count(*) FILTER (WHERE late) AS late_lines,
       CAST(sum(units) FILTER (WHERE late) AS BIGINT) AS late_units, sum(revenue) FILTER (WHERE late) AS late_revenue,
       count(*) AS lines
FROM (SELECT *, loaded_at > sold_at + INTERVAL 7 DAY AS late FROM valid)
GROUP BY 1 HAVING count(*) FILTER (WHERE late) > 0
