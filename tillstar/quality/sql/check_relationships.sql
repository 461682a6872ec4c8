-- uses: stg_sales, stg_stream_pos, stg_inventory, dim_product, dim_store
WITH named AS (
    SELECT 'stg_sales' AS model, 'sku' AS column_name, sku AS missing_value FROM stg_sales
    UNION ALL SELECT 'stg_stream_pos', 'sku', sku FROM stg_stream_pos
    UNION ALL SELECT 'stg_inventory', 'sku', sku FROM stg_inventory
    UNION ALL SELECT 'stg_stream_pos', 'store_id', store_id FROM stg_stream_pos
), known AS (
    SELECT 'sku' AS column_name, sku AS missing_value FROM dim_product
    UNION ALL SELECT 'store_id', store_id FROM dim_store
)
SELECT model, column_name, missing_value, count(*) AS row_count
FROM named ANTI JOIN known USING (column_name, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL
