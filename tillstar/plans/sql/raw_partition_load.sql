-- uses: loaded_lines
SELECT * REPLACE (timezone('UTC', sold_at) AS sold_at)
FROM raw_sales
WHERE load_date NOT IN (SELECT file_date FROM landing_lines WHERE feed = 'sales')
UNION ALL
SELECT transaction_id, store_id, sku, qty, unit_price, discount, sold_at, load_date
FROM loaded_lines
WHERE feed = 'sales'
