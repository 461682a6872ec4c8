-- uses: usable_counts
WITH days AS (
    SELECT store_id, sku,
           unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS stock_date
    FROM usable_counts
    GROUP BY store_id, sku
)
SELECT d.*, c.units_on_hand, c.units_in_transit, d.stock_date - c.snapshot_date AS age_days
FROM days d
ASOF JOIN usable_counts c ON c.store_id = d.store_id AND c.sku = d.sku AND d.stock_date >= c.snapshot_date
