-- uses: keyed_sales
SELECT transaction_id, sales_key, product_key, store_key, date_key, source_type,
       sold_at, quantity, gross_amount, discount_amount, net_amount
FROM keyed_sales
WHERE source_type = 'batch' OR transaction_id NOT IN (SELECT transaction_id FROM stg_sales)
