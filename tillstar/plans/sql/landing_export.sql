SELECT nullif(sku, '') AS sku, nullif(product_name, '') AS product_name, nullif(brand, '') AS brand,
       nullif(category, '') AS category, pack_size, load_date
FROM raw_product_master
