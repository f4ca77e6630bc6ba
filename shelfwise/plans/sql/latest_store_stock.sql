-- Latest shelf count per store and SKU; equal count times keep the greatest on_hand.
SELECT store_code, sku, counted_at, on_hand, CAST(greatest(coalesce(on_hand, 0), 0) AS BIGINT) AS usable FROM (
  SELECT store_code, upper(trim(sku)) AS sku, counted_at, on_hand,
         row_number() OVER (PARTITION BY store_code, upper(trim(sku)) ORDER BY counted_at DESC, on_hand DESC NULLS LAST) AS rn
  FROM store_stock) WHERE rn = 1
