-- Sales growth after a shelf-space change, against stores of the format that kept their space.
WITH valid AS (
  SELECT DISTINCT line_id, upper(trim(store_code)) AS store_code, upper(trim(sku)) AS sku, sold_at, revenue
  FROM pos_lines
  WHERE upper(trim(sku)) IN (SELECT upper(trim(sku)) FROM products WHERE sku IS NOT NULL)
    AND upper(trim(store_code)) IN (SELECT upper(trim(store_code)) FROM stores)
    AND units IS NOT NULL AND sold_at >= TIMESTAMP '2024-01-01' AND sold_at < TIMESTAMP '2026-01-01'
), cur AS (
  SELECT * FROM (
    SELECT upper(trim(sku)) AS sku, product_group,
           row_number() OVER (PARTITION BY upper(trim(sku)) ORDER BY updated_at DESC) AS rn
    FROM products) WHERE rn = 1
), days AS (
  SELECT store_code, product_group AS grp, CAST(sold_at AS DATE) AS day, sum(revenue) AS revenue
  FROM valid JOIN cur USING (sku) GROUP BY ALL
), versions AS (
  SELECT store_code, lower(trim(product_group)) AS grp, valid_from, max(shelf_metres) AS metres FROM shelf_space
  WHERE lower(trim(product_group)) IN ('premium', 'core', 'value', 'family packs', 'travel sizes') GROUP BY ALL
), changes AS (
  SELECT c.*, s.store_format FROM (
    SELECT *, lag(metres) OVER (PARTITION BY store_code, grp ORDER BY valid_from) AS old FROM versions) c
  JOIN stores s USING (store_code)
  WHERE old <> metres AND valid_from BETWEEN DATE '2024-04-01' AND DATE '2025-10-02'
), pairs AS (
  SELECT c.store_code, c.grp, c.valid_from, o.store_code AS other
  FROM changes c JOIN stores o ON o.store_format = c.store_format
  WHERE o.store_code = c.store_code
     OR (EXISTS (SELECT 1 FROM versions v WHERE v.store_code = o.store_code AND v.grp = c.grp)
         AND NOT EXISTS (SELECT 1 FROM versions v WHERE v.store_code = o.store_code AND v.grp = c.grp
                         AND v.valid_from >= c.valid_from - 91 AND v.valid_from < c.valid_from + 91))
), sums AS (
  SELECT p.*, coalesce(sum(d.revenue) FILTER (WHERE d.day < p.valid_from), 0) AS before,
         coalesce(sum(d.revenue) FILTER (WHERE d.day >= p.valid_from), 0) AS after
  FROM pairs p LEFT JOIN days d ON d.store_code = p.other AND lower(d.grp) = p.grp
    AND d.day >= p.valid_from - 91 AND d.day < p.valid_from + 91
  GROUP BY p.store_code, p.grp, p.valid_from, p.other
), sides AS (
  SELECT store_code, grp, valid_from, sum(before) FILTER (WHERE other = store_code) AS before,
         sum(after) FILTER (WHERE other = store_code) AS after, count(*) FILTER (WHERE other <> store_code) AS controls,
         sum(before) FILTER (WHERE other <> store_code) AS cb, sum(after) FILTER (WHERE other <> store_code) AS ca
  FROM sums GROUP BY ALL
), growth AS (
  SELECT *, CASE WHEN before > 0 THEN (CAST(after AS DOUBLE) / before - 1) * 100 END AS growth_pct,
         CASE WHEN cb > 0 THEN (CAST(ca AS DOUBLE) / cb - 1) * 100 END AS control_growth_pct
  FROM sides
)
SELECT store_code, upper(grp[1]) || grp[2:] AS product_group, valid_from AS changed_on, old AS metres_before,
       metres AS metres_after, before, after, growth_pct, controls, control_growth_pct,
       growth_pct - control_growth_pct AS effect_pct
FROM changes JOIN growth USING (store_code, grp, valid_from)
