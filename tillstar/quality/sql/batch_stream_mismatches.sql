-- uses: stg_stream_pos, stg_sales_by_line
WITH compared AS (
    SELECT s.transaction_id, s.sku,
           CASE WHEN s.transaction_id NOT IN (SELECT transaction_id FROM stg_sales_by_line) THEN 'not_in_batch'
                WHEN b.sku IS NULL THEN 'sku'
                WHEN s.store_id IS DISTINCT FROM b.store_id THEN 'store'
                WHEN s.quantity IS DISTINCT FROM b.quantity THEN 'quantity'
                WHEN s.unit_price IS DISTINCT FROM b.unit_price THEN 'price' END AS issue,
           s.store_id AS stream_store_id, b.store_id AS batch_store_id,
           s.quantity AS stream_quantity, b.quantity AS batch_quantity,
           s.unit_price AS stream_unit_price, b.unit_price AS batch_unit_price
    FROM stg_stream_pos s
    LEFT JOIN stg_sales_by_line b ON b.transaction_id = s.transaction_id AND b.sku = s.sku
)
SELECT * FROM compared WHERE issue IS NOT NULL
