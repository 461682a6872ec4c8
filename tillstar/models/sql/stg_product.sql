-- uses: stg_product_files
SELECT * EXCLUDE (load_date)
FROM stg_product_files
WHERE load_date = (SELECT max(load_date) FROM raw_product_master)
