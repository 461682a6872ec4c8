-- uses: timely_events
SELECT store_id, date_trunc('hour', event_ts) AS window_start,
       count(*) AS event_count, sum(qty)::BIGINT AS units, sum(qty * unit_price) AS net_amount
FROM timely_events
GROUP BY ALL
