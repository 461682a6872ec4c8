-- uses: landing_rejects
WITH readable AS MATERIALIZED (
    SELECT line_id, feed, file_date, names, fields
    FROM split_lines ANTI JOIN landing_rejects USING (line_id)
    WHERE is_content AND in_force
)
SELECT line_id, feed, file_date AS load_date,
       f['transaction_id'] AS transaction_id, f['store_id'] AS store_id, f['sku'] AS sku,
       f['qty']::BIGINT AS qty, f['unit_price']::DOUBLE AS unit_price, f['discount']::DOUBLE AS discount,
       f['sold_at']::TIMESTAMP AS sold_at,
       f['units_on_hand']::BIGINT AS units_on_hand, f['units_in_transit']::BIGINT AS units_in_transit,
       f['snapshot_date']::DATE AS snapshot_date,
       f['product_name'] AS product_name, f['brand'] AS brand, f['category'] AS category,
       f['pack_size']::BIGINT AS pack_size
FROM (SELECT *, map(names, fields) AS f FROM readable)
