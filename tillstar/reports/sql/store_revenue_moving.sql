-- uses: described_sales
WITH daily AS (
    SELECT store_id, sale_date, sum(net_amount) AS net_amount
    FROM described_sales
    WHERE is_reconciled AND store_id IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT store_id, unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM daily
    GROUP BY store_id
), filled AS (
    SELECT store_id, sale_date, coalesce(net_amount, 0) AS net_amount
    FROM days LEFT JOIN daily USING (store_id, sale_date)
), moving AS (
    SELECT *,
           sum(net_amount) OVER (PARTITION BY store_id ORDER BY sale_date ROWS 6 PRECEDING) AS net_7d,
           sum(net_amount) OVER (PARTITION BY store_id, date_trunc('month', sale_date) ORDER BY sale_date)
               AS net_month_to_date
    FROM filled
)
SELECT today.*,
       CASE WHEN earlier.net_7d > 0 THEN (today.net_7d - earlier.net_7d)::DOUBLE / earlier.net_7d::DOUBLE END
           AS week_growth
FROM moving today
LEFT JOIN moving earlier ON earlier.store_id = today.store_id AND earlier.sale_date = today.sale_date - 7
