SELECT upper(regexp_replace(sku, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS sku,
       regexp_replace(product_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS product_name,
       regexp_replace(brand, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS brand,
       lower(regexp_replace(category, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS category,
       pack_size, load_date
FROM raw_product_master
WHERE sku IS NOT NULL
