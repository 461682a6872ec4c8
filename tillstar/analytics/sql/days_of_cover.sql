-- uses: usable_counts, daily_store_sku_sales
WITH latest AS (
    SELECT store_id, sku, snapshot_date, units_on_hand, units_in_transit
    FROM usable_counts
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY store_id, sku)
), with_sales AS (
    SELECT c.*, coalesce(sum(s.units), 0)::BIGINT AS units_28d
    FROM latest c
    LEFT JOIN daily_store_sku_sales s
        ON s.store_id = c.store_id AND s.sku = c.sku
        AND s.sale_date BETWEEN c.snapshot_date - 27 AND c.snapshot_date
    GROUP BY ALL
)
SELECT *,
       CASE WHEN units_28d > 0 THEN 28 * units_on_hand / units_28d END AS cover_days,
       CASE WHEN units_28d > 0 THEN 28 * (units_on_hand + coalesce(units_in_transit, 0)) / units_28d END
           AS cover_days_with_transit,
       units_on_hand > 0 AND units_28d <= 0 AS is_dead_stock
FROM with_sales
