-- uses: stg_inventory, dim_product, dim_store, dim_date
SELECT md5(concat_ws('-', i.sku, i.store_id, coalesce(i.snapshot_date::VARCHAR, '<null>'))) AS inventory_key,
       p.product_key, s.store_key, d.date_key, i.units_on_hand, i.units_in_transit
FROM stg_inventory i
LEFT JOIN dim_product p ON p.sku = i.sku AND p.is_current
LEFT JOIN dim_store s ON s.store_id = i.store_id
LEFT JOIN dim_date d ON d.date = i.snapshot_date
