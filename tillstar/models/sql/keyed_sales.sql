-- uses: sales_measures, dim_product, dim_store, dim_date
SELECT md5(concat_ws('-', m.transaction_id, m.sku, m.source_type)) AS sales_key,
       p.product_key, s.store_key, d.date_key, m.*
FROM sales_measures m
LEFT JOIN dim_product p ON p.sku = m.sku AND p.is_current
LEFT JOIN dim_store s ON s.store_id = m.store_id
LEFT JOIN dim_date d ON d.date = m.sold_at::DATE
