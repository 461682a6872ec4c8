SELECT store_id,
       upper(regexp_replace(sku, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS sku,
       units_on_hand, units_in_transit, snapshot_date
FROM raw_inventory
WHERE store_id IS NOT NULL AND sku IS NOT NULL
