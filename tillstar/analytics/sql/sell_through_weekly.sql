-- uses: usable_counts, daily_store_sku_sales
WITH closing AS (
    SELECT store_id, sku, date_trunc('week', snapshot_date)::DATE AS week_start,
           arg_max(units_on_hand, snapshot_date) AS closing_on_hand
    FROM usable_counts
    GROUP BY ALL
), sold AS (
    SELECT store_id, sku, date_trunc('week', sale_date)::DATE AS week_start, sum(units)::BIGINT AS units
    FROM daily_store_sku_sales
    GROUP BY ALL
)
SELECT store_id, sku, week_start, coalesce(units, 0) AS units_sold, closing_on_hand,
       CASE WHEN units_sold >= 0 AND closing_on_hand >= 0
            THEN units_sold / nullif(units_sold + closing_on_hand, 0) END AS sell_through
FROM closing FULL JOIN sold USING (store_id, sku, week_start)
