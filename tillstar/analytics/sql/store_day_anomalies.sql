-- uses: stg_sales
WITH daily AS (
    SELECT store_id, sold_at::DATE AS sale_date, count(*) AS transactions
    FROM stg_sales
    WHERE store_id IS NOT NULL AND year(sold_at) BETWEEN 2024 AND 2027
    GROUP BY ALL
), days AS (
    SELECT store_id, unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM daily
    GROUP BY store_id
)
SELECT store_id, sale_date, coalesce(transactions, 0) AS transaction_count,
       median(coalesce(transactions, 0)) OVER (PARTITION BY store_id, dayofweek(sale_date)) AS expected_count,
       (transaction_count - expected_count) / sqrt(expected_count + 1) AS score
FROM days LEFT JOIN daily USING (store_id, sale_date)
QUALIFY abs(score) > 3
