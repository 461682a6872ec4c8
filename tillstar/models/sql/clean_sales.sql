SELECT transaction_id, store_id,
       upper(regexp_replace(sku, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS sku,
       qty AS quantity,
       unit_price::VARCHAR::DECIMAL(38, 9) AS unit_price,
       discount::VARCHAR::DECIMAL(38, 9) AS discount_amount,
       timezone('UTC', sold_at) AS sold_at,
       load_date
FROM raw_sales
WHERE transaction_id IS NOT NULL AND sku IS NOT NULL
