-- uses: pos_parse_events
WITH sizes AS (
    SELECT message_id, count(*) AS copies, max(octet_length(payload)) AS bytes FROM pos_messages GROUP BY ALL
)
SELECT date_trunc('hour', publish_ts) AS window_start, sum(copies)::BIGINT AS deliveries, count(*) AS messages,
       sum(bytes)::BIGINT AS payload_bytes, count(*) FILTER (NOT is_valid) AS rejected,
       rejected / messages AS reject_rate,
       count(*) FILTER (event_ts < publish_ts - INTERVAL 1 HOUR) AS late,
       count(*) FILTER (event_ts > publish_ts + INTERVAL 5 MINUTE) AS ahead,
       count(*) FILTER (is_valid AND event_ts IS NULL) AS untimed
FROM (SELECT DISTINCT * FROM pos_parse_events) JOIN sizes USING (message_id)
GROUP BY window_start
