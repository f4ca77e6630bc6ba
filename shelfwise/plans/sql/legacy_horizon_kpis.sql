-- Legacy horizon view: category MAPE, demand, risk count and order units scaled per horizon.
WITH hist AS (WITH lines AS (
  SELECT DISTINCT line_id, upper(trim(store_code)) AS store_code, upper(trim(sku)) AS sku, sold_at, units, revenue
  FROM pos_lines
), valid AS (
  SELECT * FROM lines
  WHERE sku IN (SELECT upper(trim(sku)) FROM products WHERE sku IS NOT NULL)
    AND store_code IN (SELECT upper(trim(store_code)) FROM stores)
    AND units IS NOT NULL
    AND sold_at >= TIMESTAMP '2024-01-01' AND sold_at < TIMESTAMP '2026-01-01'
), weekly AS (
  SELECT sku, CAST(date_trunc('week', sold_at) AS DATE) AS week_start, sum(units) AS units,
         sum(revenue) AS revenue, count(*) AS lines
  FROM valid GROUP BY 1, 2
), spine AS (
  SELECT sku, CAST(unnest(generate_series(min(week_start), DATE '2025-12-29', INTERVAL 7 DAY)) AS DATE) AS week_start
  FROM weekly GROUP BY sku
)
SELECT s.sku, s.week_start, CAST(coalesce(w.units, 0) AS BIGINT) AS units,
       CAST(coalesce(w.revenue, 0) AS DECIMAL(28,2)) AS revenue, CAST(coalesce(w.lines, 0) AS BIGINT) AS lines
FROM spine s LEFT JOIN weekly w USING (sku, week_start)
),
per_cat AS (SELECT c.category, h.week_start, sum(h.units) AS units FROM hist h LEFT JOIN (SELECT * FROM (SELECT upper(trim(sku)) AS sku, category, product_group, unit_cost,
         row_number() OVER (PARTITION BY upper(trim(sku)) ORDER BY updated_at DESC) AS rn FROM products) WHERE rn = 1) c USING (sku) GROUP BY 1, 2),
series AS (SELECT category, week_start, CAST(units AS BIGINT) AS units FROM per_cat
           UNION ALL SELECT 'all', week_start, CAST(sum(units) AS BIGINT) FROM per_cat GROUP BY week_start),
s AS (SELECT * FROM series WHERE week_start <= DATE '2025-12-22'),
stats AS (SELECT category, avg(units) FILTER (WHERE week_start < DATE '2025-09-29' AND week_start >= DATE '2025-09-01') AS ma
          FROM s GROUP BY category),
weeks AS (SELECT CAST(unnest(generate_series(DATE '2025-09-29', DATE '2025-12-22', INTERVAL 7 DAY)) AS DATE) AS week_start),
h AS (SELECT st.category, st.ma AS f, CAST(coalesce(s.units, 0) AS DOUBLE) AS a
      FROM stats st CROSS JOIN weeks w LEFT JOIN s ON s.category = st.category AND s.week_start = w.week_start),
acc AS (SELECT category,
               CASE WHEN count(f) > 0 THEN avg(CASE WHEN f IS NOT NULL AND a <> 0 THEN abs(f - a) / abs(a) * 100 END) END AS mape,
               CASE WHEN count(f) > 0 AND sum(a) <> 0 THEN sum(f - a) / sum(a) * 100 END AS bias
        FROM h GROUP BY category), dem AS (WITH lines AS (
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
    SELECT upper(trim(sku)) AS sku, category, product_group, unit_cost,
           row_number() OVER (PARTITION BY upper(trim(sku)) ORDER BY updated_at DESC) AS rn
    FROM products) WHERE rn = 1
), per AS (
  SELECT c.category, CAST(coalesce(sum(v.units), 0) AS BIGINT) AS base_demand
  FROM (SELECT DISTINCT category FROM cur) c
  LEFT JOIN (SELECT v.units, cur.category FROM valid v JOIN cur USING (sku)
             WHERE v.sold_at >= TIMESTAMP '2025-12-02' AND v.sold_at < TIMESTAMP '2026-01-01') v
    ON v.category = c.category
  GROUP BY c.category
), base AS (
  SELECT * FROM per UNION ALL SELECT 'all', CAST(coalesce(sum(base_demand), 0) AS BIGINT) FROM per
), sc(scenario, factor) AS (VALUES ('base', 1.0e0), ('promotion', 1.18e0), ('slowdown', 0.88e0)),
hz(horizon) AS (VALUES (30), (60), (90))
SELECT category, scenario, CAST(horizon AS INTEGER) AS horizon, base_demand,
       CAST(floor(base_demand * (horizon / 30) * factor + 0.5e0) AS BIGINT) AS demand
FROM base CROSS JOIN sc CROSS JOIN hz
), k AS (SELECT coalesce(category, 'all') AS category,
       CAST(coalesce(sum(safety), 0) AS BIGINT) AS total_safety, CAST(coalesce(sum(order_qty), 0) AS BIGINT) AS total_order,
       CAST(coalesce(sum(greatest(0, stock - forecast)) FILTER (WHERE risk = 'Excess'), 0) AS BIGINT) AS excess_units,
       CAST(count(*) FILTER (WHERE risk = 'High') AS BIGINT) AS high_risk,
       CAST(floor(avg(cover_days) + 0.5e0) AS BIGINT) AS mean_cover, CAST(count(*) AS BIGINT) AS skus
FROM (WITH lines AS (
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
) plan
GROUP BY ROLLUP (category)
),
hz(horizon, f, mape_add, risk_mult, order_mult) AS (VALUES (30, 1.0e0, 0.0e0, 1.0e0, 1.0e0), (60, 1.92e0, 0.8e0, 1.19e0, 1.82e0),
                                                          (90, 2.78e0, 1.5e0, 1.38e0, 2.55e0)),
j AS (SELECT d.category, d.base_demand, a.mape, k.high_risk, k.total_order
      FROM (SELECT DISTINCT category, base_demand FROM dem) d LEFT JOIN acc a USING (category) LEFT JOIN k USING (category))
SELECT category, CAST(horizon AS INTEGER) AS horizon, mape + mape_add AS mape,
       CAST(floor(base_demand * f + 0.5e0) AS BIGINT) AS demand, CAST(floor(high_risk * risk_mult + 0.5e0) AS BIGINT) AS risk,
       CAST(floor(total_order * order_mult + 0.5e0) AS BIGINT) AS order_units
FROM j CROSS JOIN hz
