-- uses: stg_product, fct_sales_unified, quality_report
WITH measured(model, row_count, unit_total, net_total) AS (
    SELECT 'fct_sales', count(*), sum(quantity), sum(net_amount) FROM fct_sales
    UNION ALL SELECT 'fct_sales_unified', count(*), sum(quantity), sum(net_amount) FROM fct_sales_unified
    UNION ALL SELECT 'fct_inventory', count(*), sum(units_on_hand), NULL FROM fct_inventory
    UNION ALL SELECT 'dim_date', count(*), NULL, NULL FROM dim_date
    UNION ALL SELECT 'dim_store', count(*), NULL, NULL FROM dim_store
    UNION ALL SELECT 'dim_product', count(*), NULL, NULL FROM dim_product
    UNION ALL SELECT 'stg_sales', count(*), sum(quantity), NULL FROM stg_sales
    UNION ALL SELECT 'stg_stream_pos', count(*), sum(quantity), NULL FROM stg_stream_pos
    UNION ALL SELECT 'stg_inventory', count(*), sum(units_on_hand), NULL FROM stg_inventory
    UNION ALL SELECT 'stg_product', count(*), NULL, NULL FROM stg_product
    UNION ALL
    SELECT 'int_sales_enriched', count(*), sum(quantity), sum(net_amount)
    FROM sales_measures WHERE source_type = 'batch'
    UNION ALL
    SELECT 'int_stream_enriched', count(*), sum(quantity), sum(net_amount)
    FROM sales_measures WHERE source_type = 'stream'
)
SELECT model, row_count, unit_total::BIGINT AS unit_total, net_total, count(*) FILTER (NOT passed) AS failed_checks
FROM measured LEFT JOIN quality_report USING (model)
GROUP BY ALL
