-- uses: sales_summary, revenue_trend, revenue_by_category, revenue_by_store, top_products, source_split, inventory_risk
SELECT 'sales_summary' AS report, unnest([1, 2, 3])::BIGINT AS row_no,
       unnest(['total_revenue', 'units_sold', 'avg_order_value']) AS label,
       unnest([total_revenue, units_sold, avg_order_value]) AS amount
FROM sales_summary
UNION ALL
SELECT 'revenue_trend', row_number() OVER (ORDER BY date NULLS FIRST), date, net_amount FROM revenue_trend
UNION ALL
SELECT 'revenue_by_category', row_number() OVER (ORDER BY net_amount DESC, category), category, net_amount
FROM revenue_by_category
UNION ALL
SELECT 'revenue_by_store', row_number() OVER (ORDER BY net_amount DESC, store_id), store_id, net_amount
FROM revenue_by_store
UNION ALL
SELECT 'top_products', row_number() OVER (ORDER BY net_amount DESC, product_name, sku, brand), sku, net_amount
FROM top_products
UNION ALL
SELECT 'source_split', row_number() OVER (ORDER BY source_type), source_type, net_amount FROM source_split
UNION ALL
SELECT 'inventory_risk',
       row_number() OVER (
           ORDER BY units_on_hand NULLS FIRST, store_id, product_name, sku, category, units_in_transit) AS row_no,
       sku, units_on_hand
FROM inventory_risk
QUALIFY row_no <= 15
