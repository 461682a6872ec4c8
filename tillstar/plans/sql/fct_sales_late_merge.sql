-- uses: run_days, keyed_sales
WITH first_seen AS (
    SELECT w.transaction_id, min(run_day) AS merged_on
    FROM stg_sales w
    JOIN clean_sales c ON c.transaction_id = w.transaction_id
        AND (c.store_id, c.sku, c.quantity, c.unit_price, c.discount_amount, c.sold_at)
            IS NOT DISTINCT FROM (w.store_id, w.sku, w.quantity, w.unit_price, w.discount_amount, w.sold_at)
    JOIN run_days ON c.load_date <= run_day
    GROUP BY ALL
)
SELECT transaction_id, md5(transaction_id || '-' || sku) AS sales_key, product_key, store_key, date_key,
       sold_at, quantity, gross_amount, discount_amount, net_amount, merged_on
FROM keyed_sales JOIN first_seen USING (transaction_id)
WHERE source_type = 'batch'
