-- uses: days_of_cover, shipment_reconciliation, dim_product
WITH calendar AS (
    SELECT store_id, sku, snapshot_date - unnest(range(28))::INTEGER AS sale_date FROM days_of_cover
), demand AS (
    SELECT store_id, sku, avg(coalesce(units, 0)) AS rate, stddev_pop(coalesce(units, 0)) AS scatter
    FROM calendar LEFT JOIN daily_store_sku_sales USING (store_id, sku, sale_date)
    GROUP BY ALL
), lead_times AS (
    SELECT store_id, ceil(avg(lead_days))::BIGINT AS days FROM shipment_reconciliation GROUP BY ALL
), positions AS (
    SELECT store_id, sku, snapshot_date,
           greatest(units_on_hand, 0) + greatest(units_in_transit, 0) AS available_units,
           coalesce(days, 4) AS lead_days,
           ceil(round(rate * (lead_days + 1) + 1.65 * scatter * sqrt(lead_days + 1), 6))::BIGINT AS reorder_point,
           greatest(pack_size, 1) AS pack_size, units_28d
    FROM days_of_cover
    JOIN demand USING (store_id, sku)
    LEFT JOIN lead_times USING (store_id)
    LEFT JOIN (SELECT sku, pack_size FROM dim_product WHERE is_current) USING (sku)
)
SELECT * EXCLUDE (units_28d),
       ceil((reorder_point + ceil(units_28d / 2) - available_units) / pack_size)::BIGINT * pack_size AS order_units
FROM positions
WHERE units_28d > 0 AND available_units <= reorder_point
