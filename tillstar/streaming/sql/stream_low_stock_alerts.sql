-- uses: timely_events, stg_inventory
WITH opening AS (
    SELECT store_id, sku, max(snapshot_date) AS counted_on, arg_max(units_on_hand, snapshot_date) AS opening_units
    FROM stg_inventory
    WHERE snapshot_date IS NOT NULL AND units_on_hand IS NOT NULL
    GROUP BY ALL
), levels AS (
    SELECT store_id, sku, opening_units, event_ts,
           (opening_units - sum(qty) OVER (PARTITION BY store_id, sku ORDER BY event_ts))::BIGINT AS level
    FROM timely_events JOIN opening USING (store_id, sku)
    WHERE opening_units >= 20 AND event_ts::DATE > counted_on
)
SELECT store_id, sku, opening_units, min(event_ts) AS alert_ts, arg_min(level, event_ts) AS units_left
FROM levels
WHERE level < 20
GROUP BY ALL
