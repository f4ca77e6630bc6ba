-- Current product master: latest version per standardised SKU.
SELECT sku, product, category, product_group, brand, size_ml, variant, unit_cost, list_price, lead_days, updated_at
FROM (
  SELECT upper(trim(sku)) AS sku, product, category, product_group, brand, size_ml, variant, unit_cost,
         list_price, lead_days, updated_at,
         row_number() OVER (PARTITION BY upper(trim(sku)) ORDER BY updated_at DESC) AS rn
  FROM (SELECT DISTINCT * FROM products)
) WHERE rn = 1
