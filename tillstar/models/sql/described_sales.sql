-- uses: keyed_sales
SELECT f.sales_key, f.source_type, d.date AS sale_date, d.day_name, d.is_weekend, s.store_id,
       p.sku, p.product_name, p.brand, p.category, p.pack_size, f.quantity, f.net_amount, f.sku AS sold_sku,
       f.source_type = min(f.source_type) OVER (PARTITION BY f.transaction_id) AS is_reconciled
FROM keyed_sales f
LEFT JOIN dim_product p USING (product_key)
LEFT JOIN dim_store s USING (store_key)
LEFT JOIN dim_date d USING (date_key)
