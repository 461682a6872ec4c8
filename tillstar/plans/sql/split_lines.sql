WITH feeds(feed, names, types) AS (VALUES
    ('sales', ['transaction_id', 'store_id', 'sku', 'qty', 'unit_price', 'discount', 'sold_at'],
     ['string', 'string', 'string', 'bigint', 'double', 'double', 'timestamp']),
    ('inventory', ['store_id', 'sku', 'units_on_hand', 'units_in_transit', 'snapshot_date'],
     ['string', 'string', 'bigint', 'bigint', 'date']),
    ('product_master', ['sku', 'product_name', 'brand', 'category', 'pack_size'],
     ['string', 'string', 'string', 'string', 'bigint'])
)
SELECT *, line_text NOT IN ('', array_to_string(names, ',')) AS is_content,
       delivery = max(delivery) OVER (PARTITION BY feed, file_date) AS in_force,
       CASE WHEN regexp_full_match(line_text || ',', '(("([^"\r\n]|"")*"|[^",\r\n]*),)*') THEN list_transform(
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
           lambda field: nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, ''))
       END AS fields
FROM landing_lines JOIN feeds USING (feed)
