-- uses: stg_product_files
WITH changes AS (
    SELECT * EXCLUDE (load_date), load_date::TIMESTAMP AS valid_from
    FROM stg_product_files
    QUALIFY lag((product_name, brand, category, pack_size)) OVER (PARTITION BY sku ORDER BY load_date)
        IS DISTINCT FROM (product_name, brand, category, pack_size)
)
SELECT md5(sku || '-' || strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f')) AS product_key, *,
       lead(valid_from) OVER (PARTITION BY sku ORDER BY valid_from) AS valid_to,
       valid_to IS NULL AS is_current
FROM changes
