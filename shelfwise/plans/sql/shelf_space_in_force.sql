-- Planogram metres in force on 2025-12-31 per store and canonical product group.
WITH s AS (
  SELECT DISTINCT store_code,
         CASE lower(trim(product_group)) WHEN 'premium' THEN 'Premium' WHEN 'core' THEN 'Core' WHEN 'value' THEN 'Value'
              WHEN 'family packs' THEN 'Family packs' WHEN 'travel sizes' THEN 'Travel sizes' END AS product_group,
         valid_from, shelf_metres
  FROM shelf_space WHERE valid_from <= DATE '2025-12-31'
)
SELECT store_code, product_group, valid_from, shelf_metres FROM (
  SELECT *, row_number() OVER (PARTITION BY store_code, product_group
                               ORDER BY valid_from DESC, shelf_metres IS NOT NULL DESC, shelf_metres DESC) AS rn
  FROM s WHERE product_group IS NOT NULL) WHERE rn = 1
