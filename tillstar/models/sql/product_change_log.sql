-- uses: dim_product
WITH compared AS (
    SELECT newer.sku, newer.valid_from AS changed_at,
           unnest(['product_name', 'brand', 'category', 'pack_size']) AS attribute,
           unnest([older.product_name, older.brand, older.category, older.pack_size::VARCHAR]) AS old_value,
           unnest([newer.product_name, newer.brand, newer.category, newer.pack_size::VARCHAR]) AS new_value,
           date_diff('day', older.valid_from, newer.valid_from) AS days_since_previous
    FROM dim_product newer
    JOIN dim_product older ON older.sku = newer.sku AND older.valid_to = newer.valid_from
)
SELECT * FROM compared WHERE old_value IS DISTINCT FROM new_value
