-- Typed clearance inputs read as numbers: blank, text, NaN and negative values become 0.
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
)
SELECT *, stock * unit_cost AS stock_value FROM inputs
