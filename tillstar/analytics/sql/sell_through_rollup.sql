-- uses: sell_through_weekly, dim_product
SELECT CASE WHEN grouping(store_id) = 0 THEN 'store' WHEN grouping(sku) = 0 THEN 'product'
            WHEN grouping(category) = 0 THEN 'category' ELSE 'chain' END AS grain,
       week_start, store_id, category, sku,
       coalesce(sum(units_sold) FILTER (measured), 0)::BIGINT AS units_sold,
       coalesce(sum(closing_on_hand) FILTER (measured), 0)::BIGINT AS closing_on_hand,
       count(*) FILTER (measured) AS measured_positions, count(*) FILTER (NOT measured) AS unmeasured_positions,
       coalesce(sum(units_sold) FILTER (NOT measured), 0)::BIGINT AS unmeasured_units,
       sum(units_sold) FILTER (measured) / sum(units_sold + closing_on_hand) FILTER (measured) AS sell_through
FROM (SELECT *, sell_through IS NOT NULL AND closing_on_hand != 99999 AS measured FROM sell_through_weekly)
LEFT JOIN (SELECT sku, category FROM dim_product WHERE is_current) USING (sku)
GROUP BY GROUPING SETS ((week_start, store_id), (week_start, category), (week_start, category, sku), (week_start))
