-- The winning exit route per clearance request under its objective.
WITH inputs AS (
  SELECT request_id, sku,
         CASE WHEN lower(trim(objective)) IN ('profit', 'cash', 'speed', 'complexity', 'balanced')
              THEN lower(trim(objective)) ELSE 'balanced' END AS objective,
         CASE WHEN regexp_matches(trim(stock), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') AND TRY_CAST(trim(stock) AS DOUBLE) > 0 THEN TRY_CAST(trim(stock) AS DOUBLE) ELSE 0.0e0 END AS stock,
         CASE WHEN regexp_matches(trim(unit_cost), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') AND TRY_CAST(trim(unit_cost) AS DOUBLE) > 0 THEN TRY_CAST(trim(unit_cost) AS DOUBLE) ELSE 0.0e0 END AS unit_cost,
         CASE WHEN regexp_matches(trim(price), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') AND TRY_CAST(trim(price) AS DOUBLE) > 0 THEN TRY_CAST(trim(price) AS DOUBLE) ELSE 0.0e0 END AS price,
         CASE WHEN regexp_matches(trim(discount_pct), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') AND TRY_CAST(trim(discount_pct) AS DOUBLE) > 0 THEN TRY_CAST(trim(discount_pct) AS DOUBLE) ELSE 0.0e0 END AS discount_pct,
         CASE WHEN regexp_matches(trim(clearance_pct), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') AND TRY_CAST(trim(clearance_pct) AS DOUBLE) > 0 THEN TRY_CAST(trim(clearance_pct) AS DOUBLE) ELSE 0.0e0 END AS clearance_pct,
         CASE WHEN regexp_matches(trim(platform_pct), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') AND TRY_CAST(trim(platform_pct) AS DOUBLE) > 0 THEN TRY_CAST(trim(platform_pct) AS DOUBLE) ELSE 0.0e0 END AS platform_pct,
         CASE WHEN regexp_matches(trim(partner_pct), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') AND TRY_CAST(trim(partner_pct) AS DOUBLE) > 0 THEN TRY_CAST(trim(partner_pct) AS DOUBLE) ELSE 0.0e0 END AS partner_pct,
         CASE WHEN regexp_matches(trim(write_off_pct), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') AND TRY_CAST(trim(write_off_pct) AS DOUBLE) > 0 THEN TRY_CAST(trim(write_off_pct) AS DOUBLE) ELSE 0.0e0 END AS write_off_pct,
         CASE WHEN regexp_matches(trim(fulfilment_cost), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') AND TRY_CAST(trim(fulfilment_cost) AS DOUBLE) > 0 THEN TRY_CAST(trim(fulfilment_cost) AS DOUBLE) ELSE 0.0e0 END AS fulfilment_cost,
         CASE WHEN regexp_matches(trim(holding_cost), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') AND TRY_CAST(trim(holding_cost) AS DOUBLE) > 0 THEN TRY_CAST(trim(holding_cost) AS DOUBLE) ELSE 0.0e0 END AS holding_cost,
         CASE WHEN regexp_matches(trim(period_months), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') AND TRY_CAST(trim(period_months) AS DOUBLE) > 0 THEN TRY_CAST(trim(period_months) AS DOUBLE) ELSE 0.0e0 END AS period_months
  FROM clearance_requests
), routes(ord, route, discount_add, clearance_add, fees, complexity, writes_off) AS (
  VALUES (0, 'Internal', 0.0e0, -0.12e0, 'platform', 1, false), (1, 'Markdown', 0.08e0, 0.12e0, 'platform', 2, false),
         (2, 'Hybrid', 0.03e0, 0.20e0, 'both', 4, false), (3, 'Bulk', 0.18e0, 0.27e0, 'none', 2, false),
         (4, 'Write-off', 0.06e0, -0.04e0, 'platform', 1, true)
), a AS (
  SELECT i.*, i.stock * i.unit_cost AS stock_value, r.*,
         i.price * (1.0e0 - least(greatest(i.discount_pct / 100 + r.discount_add, 0.0e0), 0.95e0)) AS effective_price,
         least(i.stock, greatest(0.0e0, floor(i.stock * least(greatest(i.clearance_pct / 100 + r.clearance_add, 0.0e0), 1.0e0) + 0.5e0))) AS cleared
  FROM inputs i CROSS JOIN routes r
), b AS (
  SELECT *, CASE WHEN writes_off THEN least(greatest(0.0e0, stock - cleared),
                 floor(greatest(0.0e0, stock - cleared) * least(greatest(write_off_pct / 100, 0.0e0), 1.0e0) + 0.5e0))
            ELSE 0.0e0 END AS written,
         effective_price * cleared AS revenue,
         CASE fees WHEN 'both' THEN platform_pct / 100 + partner_pct / 100 WHEN 'platform' THEN platform_pct / 100
                   ELSE 0.0e0 END AS fee_rate
  FROM a
), c AS (
  SELECT *, revenue * fee_rate AS commission,
         CASE WHEN fees = 'none' THEN 0.0e0 ELSE cleared * fulfilment_cost END AS fulfilment,
         cleared + written AS out_units
  FROM b
), d AS (
  SELECT *, greatest(0.0e0, revenue - commission - fulfilment) AS cash,
         revenue - commission - fulfilment - out_units * unit_cost AS profit,
         greatest(0.0e0, stock - cleared - written) AS residual
  FROM c
), e AS (
  SELECT *, CASE WHEN stock_value <> 0 THEN cash / stock_value * 100 ELSE 0.0e0 END AS recovery_pct,
         CASE WHEN revenue <> 0 THEN profit / revenue * 100 ELSE 0.0e0 END AS margin_pct,
         out_units * holding_cost * period_months AS holding_avoided
  FROM d
), s AS (
  SELECT *, CASE objective WHEN 'profit' THEN profit WHEN 'cash' THEN cash WHEN 'speed' THEN out_units
              WHEN 'complexity' THEN -complexity
              ELSE profit * 0.35e0 + cash * 0.25e0 + recovery_pct * 120.0e0 + out_units * 4.0e0 - complexity * 300.0e0 END AS score,
         row_number() OVER (PARTITION BY request_id ORDER BY CASE objective WHEN 'profit' THEN profit WHEN 'cash' THEN cash WHEN 'speed' THEN out_units
              WHEN 'complexity' THEN -complexity
              ELSE profit * 0.35e0 + cash * 0.25e0 + recovery_pct * 120.0e0 + out_units * 4.0e0 - complexity * 300.0e0 END DESC, ord) AS rk
  FROM e
)
SELECT request_id, sku, objective, route, CAST(cleared AS BIGINT) AS cleared, CAST(written AS BIGINT) AS written,
       CAST(residual AS BIGINT) AS residual, revenue, cash, profit, recovery_pct, margin_pct, holding_avoided, score,
       profit >= 0 AS profitable
FROM s WHERE rk = 1
