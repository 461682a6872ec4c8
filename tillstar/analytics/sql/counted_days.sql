-- uses: usable_counts, daily_store_sku_sales
SELECT c.*, coalesce(s.units, 0) AS units
FROM usable_counts c
LEFT JOIN daily_store_sku_sales s ON s.store_id = c.store_id AND s.sku = c.sku AND s.sale_date = c.snapshot_date
