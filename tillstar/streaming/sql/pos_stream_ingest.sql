-- uses: pos_parse_events
SELECT transaction_id, date_trunc('minute', publish_ts) AS window_start, store_id, sku, qty, price, event_ts
FROM pos_parse_events
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY transaction_id, window_start ORDER BY publish_ts, message_id) = 1
