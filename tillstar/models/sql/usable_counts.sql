-- uses: stg_inventory
SELECT * FROM stg_inventory WHERE units_on_hand IS NOT NULL AND year(snapshot_date) BETWEEN 2024 AND 2027
