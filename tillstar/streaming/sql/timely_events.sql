-- uses: accepted_events
SELECT DISTINCT * EXCLUDE (publish_ts)
FROM accepted_events
WHERE event_ts BETWEEN publish_ts - INTERVAL 1 HOUR AND publish_ts + INTERVAL 5 MINUTE
