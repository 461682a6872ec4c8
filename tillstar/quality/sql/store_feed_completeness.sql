WITH delivered AS (
    SELECT 'sales' AS feed, store_id, timezone('UTC', sold_at)::DATE AS business_date, load_date FROM raw_sales
    UNION ALL SELECT 'inventory', store_id, snapshot_date, load_date FROM raw_inventory
), days AS (
    SELECT feed, unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS business_date
    FROM delivered
    GROUP BY feed
)
SELECT feed, store_id, business_date, count(load_date) AS row_count,
       count(*) FILTER (load_date > business_date) AS late_rows, min(load_date) AS first_load_date,
       CASE WHEN row_count = 0 THEN 'missing'
            WHEN first_load_date > business_date THEN 'late' ELSE 'on_time' END AS status
FROM (SELECT DISTINCT feed, store_id FROM delivered WHERE store_id IS NOT NULL)
JOIN days USING (feed)
LEFT JOIN delivered USING (feed, store_id, business_date)
GROUP BY feed, store_id, business_date
