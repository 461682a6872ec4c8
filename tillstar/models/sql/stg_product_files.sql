-- uses: clean_product
SELECT *
FROM clean_product
QUALIFY row_number() OVER (PARTITION BY sku, load_date ORDER BY product_name, brand, category, pack_size) = 1
