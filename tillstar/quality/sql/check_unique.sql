-- uses: sales_measures, fct_sales_unified
SELECT model, column_name, key_value, count(*) AS row_count
FROM (
    SELECT 'raw_sales' AS model, 'transaction_id' AS column_name, transaction_id AS key_value FROM raw_sales
    UNION ALL SELECT 'raw_stream_pos', 'transaction_id', transaction_id FROM raw_stream_pos
    UNION ALL SELECT 'sales_measures', 'transaction_id', transaction_id FROM sales_measures
    UNION ALL SELECT 'fct_sales_unified', 'sales_key', sales_key FROM fct_sales_unified
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
