-- uses: pos_parse_events
SELECT transaction_id, store_id,
       upper(regexp_replace(sku, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS sku,
       qty, price, price::VARCHAR::DECIMAL(38, 9) AS unit_price, event_ts, publish_ts
FROM pos_parse_events
WHERE is_valid
