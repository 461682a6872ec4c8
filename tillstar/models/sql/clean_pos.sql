SELECT transaction_id, store_id,
       upper(regexp_replace(sku, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS sku,
       qty AS quantity,
       price::VARCHAR::DECIMAL(38, 9) AS unit_price,
       timezone('UTC', event_ts) AS sold_at
FROM raw_stream_pos
WHERE transaction_id IS NOT NULL AND sku IS NOT NULL
