-- uses: daily_store_sku_sales
WITH demand AS (
    SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY store_id, sku ORDER BY sale_date) AS gap
    FROM daily_store_sku_sales
    WHERE units > 0
), series AS (
    SELECT store_id, sku, count(*) AS demand_days,
           list(units::DOUBLE ORDER BY sale_date) AS sizes,
           list(gap::DOUBLE ORDER BY sale_date) FILTER (gap IS NOT NULL) AS gaps
    FROM demand
    GROUP BY ALL
    HAVING demand_days >= 2
)
SELECT store_id, sku, demand_days,
       list_reduce(sizes, lambda smoothed, seen: 0.9 * smoothed + 0.1 * seen) AS smoothed_size,
       list_reduce(gaps, lambda smoothed, seen: 0.9 * smoothed + 0.1 * seen) AS smoothed_gap,
       smoothed_size / smoothed_gap AS daily_rate
FROM series
