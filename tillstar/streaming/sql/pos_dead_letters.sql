-- uses: pos_parse_events
SELECT message_id, timezone('UTC', publish_ts) AS publish_ts, hex(payload) AS payload_hex
FROM pos_messages
WHERE message_id IN (SELECT message_id FROM pos_parse_events WHERE NOT is_valid)
