-- uses: stg_sales, stg_stream_pos
SELECT source_type, transaction_id, store_id, sku, sold_at, quantity, unit_price, discount_amount,
       quantity * unit_price AS gross_amount,
       quantity * unit_price - discount_amount AS net_amount
FROM (
    SELECT 'batch' AS source_type, * FROM stg_sales
    UNION ALL BY NAME
    SELECT 'stream' AS source_type, *, 0::DECIMAL(38, 9) AS discount_amount FROM stg_stream_pos
)
