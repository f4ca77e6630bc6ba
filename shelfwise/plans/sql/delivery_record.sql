-- Lead times, late and short deliveries per SKU before 2026-01-01.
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
), cur AS (
  SELECT * FROM (
    SELECT upper(trim(sku)) AS sku, category, lead_days,
           row_number() OVER (PARTITION BY upper(trim(sku)) ORDER BY updated_at DESC) AS rn
    FROM products) WHERE rn = 1
)
SELECT sku, count(*) AS orders, avg(date_diff('day', ordered_on, arrived)) AS mean_lead,
       stddev_pop(date_diff('day', ordered_on, arrived)) AS sd_lead,
       100.0e0 * count(*) FILTER (WHERE arrived > due_on) / nullif(count(due_on), 0) AS late_pct,
       100.0e0 * count(*) FILTER (WHERE received < units) / nullif(count(units), 0) AS short_pct,
       any_value(cur.lead_days) AS lead_days
FROM status LEFT JOIN cur USING (sku) WHERE arrived IS NOT NULL GROUP BY sku
