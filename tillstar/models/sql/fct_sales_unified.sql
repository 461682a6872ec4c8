-- uses: keyed_sales
SELECT sales_key, product_key, store_key, date_key, source_type,
       sold_at, quantity, gross_amount, discount_amount, net_amount
FROM keyed_sales
