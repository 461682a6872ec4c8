-- uses: keyed_sales
SELECT md5(transaction_id || '-' || sku) AS sales_key, product_key, store_key, date_key,
       sold_at, quantity, gross_amount, discount_amount, net_amount
FROM keyed_sales
WHERE source_type = 'batch'
