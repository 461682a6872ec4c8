-- uses: dim_product
SELECT sku, product_name, brand, category, pack_size, valid_from, valid_to,
       CASE (SELECT max(load_date)::TIMESTAMP FROM raw_product_master)
           WHEN min(valid_from) OVER (PARTITION BY sku) THEN 'new_sku'
           WHEN valid_from THEN 'new_version'
           WHEN valid_to THEN 'closed' ELSE 'kept' END AS change_type
FROM dim_product
