-- uses: clean_inventory
SELECT *
FROM clean_inventory
QUALIFY row_number() OVER (
    PARTITION BY store_id, sku, snapshot_date ORDER BY units_on_hand, units_in_transit) = 1
