-- uses: usable_counts, daily_store_sku_sales
WITH pairs AS (
    SELECT store_id, sku, snapshot_date, lag(snapshot_date) OVER by_day AS previous_date,
           lag(units_on_hand) OVER by_day AS opening_units, units_on_hand AS closing_units
    FROM usable_counts
    WINDOW by_day AS (PARTITION BY store_id, sku ORDER BY snapshot_date)
), with_sales AS (
    SELECT p.*, coalesce(sum(s.units), 0)::BIGINT AS units_sold
    FROM pairs p
    LEFT JOIN daily_store_sku_sales s
        ON s.store_id = p.store_id AND s.sku = p.sku
        AND s.sale_date > p.previous_date AND s.sale_date <= p.snapshot_date
    GROUP BY ALL
)
SELECT *, closing_units - opening_units + units_sold AS movement FROM with_sales WHERE movement != 0
