-- uses: stg_sales, stg_inventory
SELECT md5(coalesce(store_id, '<null>')) AS store_key, store_id
FROM (SELECT store_id FROM stg_sales UNION SELECT store_id FROM stg_inventory)
