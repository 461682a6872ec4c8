-- uses: keyed_sales
SELECT source_type, store_id, transaction_id, sales_key, net_amount,
       count(*) OVER (PARTITION BY source_type, store_id) AS stratum_rows,
       stratum_rows / least(stratum_rows, 25) AS weight
FROM keyed_sales
QUALIFY row_number() OVER (PARTITION BY source_type, store_id ORDER BY sales_key) <= 25
