SELECT e.transaction_id, timezone('UTC', e.event_ts) AS event_ts, count(s.load_date) > 0 AS confirmed,
       min(s.load_date) AS first_load_date,
       min(s.load_date) - timezone('UTC', e.event_ts)::DATE AS days_to_confirm
FROM raw_stream_pos e
LEFT JOIN raw_sales s ON s.transaction_id = e.transaction_id AND s.sku IS NOT NULL
    AND s.sold_at BETWEEN e.event_ts - INTERVAL 5 MINUTE AND e.event_ts + INTERVAL 5 MINUTE
WHERE e.event_ts IS NOT NULL
GROUP BY e.transaction_id, e.event_ts
