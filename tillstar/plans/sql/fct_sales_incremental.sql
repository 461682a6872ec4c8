-- uses: run_days, clean_sales, dim_product, dim_date
WITH candidates AS (
    SELECT *, md5(transaction_id || '-' || sku) AS sales_key
    FROM clean_sales JOIN run_days ON load_date <= run_day
    QUALIFY row_number() OVER (
        PARTITION BY run, transaction_id
        ORDER BY sold_at DESC NULLS LAST, store_id, sku, quantity, unit_price, discount_amount) = 1
), marks AS (
    SELECT run + 1 AS run, max(sold_at) AS mark FROM candidates GROUP BY ALL
), stored AS (
    SELECT *
    FROM candidates LEFT JOIN marks USING (run)
    WHERE mark IS NULL OR sold_at > mark
    QUALIFY run = max(run) OVER (PARTITION BY sales_key)
)
SELECT s.sales_key, p.product_key, md5(s.store_id) AS store_key, d.date_key, s.sold_at, s.quantity,
       s.quantity * s.unit_price AS gross_amount, s.discount_amount,
       s.quantity * s.unit_price - s.discount_amount AS net_amount
FROM stored s
LEFT JOIN dim_product p
    ON p.sku = s.sku AND p.valid_from <= s.run_day AND s.run_day < coalesce(p.valid_to, 'infinity')
LEFT JOIN dim_date d ON d.date = s.sold_at::DATE
