WITH spellings AS (
    SELECT store_id, count(*) AS row_count
    FROM (
        SELECT store_id FROM raw_sales
        UNION ALL SELECT store_id FROM raw_inventory
        UNION ALL SELECT store_id FROM raw_stream_pos
    )
    WHERE store_id IS NOT NULL
    GROUP BY ALL
)
SELECT store_id, row_count, first(store_id) OVER store AS usual_store_id,
       first(row_count) OVER store AS usual_row_count
FROM spellings
WINDOW store AS (
    PARTITION BY upper(regexp_replace(store_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
    ORDER BY row_count DESC, store_id)
QUALIFY store_id != usual_store_id
