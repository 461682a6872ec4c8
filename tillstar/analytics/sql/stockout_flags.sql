-- uses: stg_inventory
SELECT store_id, sku, snapshot_date, units_on_hand, units_in_transit,
       coalesce(units_on_hand < 20, true) AS at_risk
FROM stg_inventory
