-- uses: stg_sales, stg_stream_pos, stg_inventory, stg_product
WITH newest AS (
    SELECT max(load_date) AS load_date FROM raw_product_master
), tallies(model, raw_rows, kept, variants, staged_rows) AS (
    SELECT 'stg_sales', (SELECT count(*) FROM raw_sales), (SELECT count(*) FROM clean_sales),
           (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (load_date) FROM clean_sales)),
           (SELECT count(*) FROM stg_sales)
    UNION ALL
    SELECT 'stg_stream_pos', (SELECT count(*) FROM raw_stream_pos), (SELECT count(*) FROM clean_pos),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM clean_pos)),
           (SELECT count(*) FROM stg_stream_pos)
    UNION ALL
    SELECT 'stg_inventory', (SELECT count(*) FROM raw_inventory), (SELECT count(*) FROM clean_inventory),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM clean_inventory)),
           (SELECT count(*) FROM stg_inventory)
    UNION ALL
    SELECT 'stg_product', (SELECT count(*) FROM raw_product_master JOIN newest USING (load_date)),
           (SELECT count(*) FROM clean_product JOIN newest USING (load_date)),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM clean_product JOIN newest USING (load_date))),
           (SELECT count(*) FROM stg_product)
)
SELECT model, raw_rows, raw_rows - kept AS missing_key_rows, kept - variants AS repeated_rows,
       variants - staged_rows AS superseded_rows, staged_rows
FROM tallies
