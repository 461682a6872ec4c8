-- uses: stg_sales_by_line
SELECT transaction_id, sku FROM stg_sales_by_line WHERE quantity > 0 AND sku != ''
