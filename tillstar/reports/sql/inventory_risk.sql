-- uses: stg_inventory, dim_product
SELECT i.store_id, p.product_name, p.sku, p.category,
       i.units_on_hand::DOUBLE AS units_on_hand, i.units_in_transit::DOUBLE AS units_in_transit
FROM stg_inventory i
LEFT JOIN dim_product p ON p.sku = i.sku AND p.is_current
WHERE i.snapshot_date = (SELECT max(snapshot_date) FROM stg_inventory)
ORDER BY i.units_on_hand NULLS FIRST, i.store_id, p.product_name, p.sku, p.category, i.units_in_transit
LIMIT 20
