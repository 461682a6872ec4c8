-- uses: usable_counts, daily_store_sku_sales
WITH steps AS (
    SELECT store_id, sku, snapshot_date, lag(snapshot_date) OVER days AS previous_date,
           lag(units_in_transit) OVER days - units_in_transit AS shipped_units,
           units_on_hand - lag(units_on_hand) OVER days AS gained
    FROM usable_counts
    WHERE units_in_transit IS NOT NULL AND units_on_hand != 99999
    WINDOW days AS (PARTITION BY store_id, sku ORDER BY snapshot_date)
), arrivals AS (
    SELECT store_id, sku, snapshot_date AS arrived_on, shipped_units,
           (SELECT max(snapshot_date) FROM steps d
            WHERE d.store_id = a.store_id AND d.sku = a.sku AND d.shipped_units < 0
                AND d.snapshot_date < a.snapshot_date) AS dispatched_on,
           gained + (SELECT coalesce(sum(units), 0)::BIGINT FROM daily_store_sku_sales s
                     WHERE s.store_id = a.store_id AND s.sku = a.sku
                         AND s.sale_date > a.previous_date AND s.sale_date <= a.snapshot_date) AS received_units
    FROM steps a
    WHERE shipped_units > 0
)
SELECT store_id, sku, arrived_on, dispatched_on, arrived_on - dispatched_on AS lead_days,
       shipped_units, received_units,
       CASE WHEN received_units >= shipped_units THEN 'complete'
            WHEN received_units > 0 THEN 'short' ELSE 'missing' END AS status
FROM arrivals
