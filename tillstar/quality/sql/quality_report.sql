-- uses: fct_sales, fct_inventory
WITH cells AS (
    SELECT 'dim_store' AS model, unnest(['store_key', 'store_id']) AS column_name,
           unnest([store_key, store_id]) AS value
    FROM dim_store
    UNION ALL
    SELECT 'dim_date', unnest(['date_key', 'date']), unnest([date_key, date::VARCHAR]) FROM dim_date
    UNION ALL
    SELECT 'dim_product', unnest(['product_key', 'sku', 'category']), unnest([product_key, sku, category])
    FROM dim_product
    UNION ALL
    SELECT 'fct_sales', unnest(['sales_key', 'product_key', 'store_key', 'date_key', 'net_amount']),
           unnest([sales_key, product_key, store_key, date_key, net_amount::VARCHAR])
    FROM fct_sales
    UNION ALL
    SELECT 'fct_inventory', unnest(['inventory_key', 'product_key', 'store_key', 'date_key', 'units_on_hand']),
           unnest([inventory_key, product_key, store_key, date_key, units_on_hand::VARCHAR])
    FROM fct_inventory
), checks AS (
    SELECT model, unnest(column_names) AS column_name, check_name
    FROM (VALUES
        ('dim_store', 'unique', ['store_key']),
        ('dim_store', 'not_null', ['store_key', 'store_id']),
        ('dim_date', 'unique', ['date_key', 'date']),
        ('dim_date', 'not_null', ['date_key', 'date']),
        ('dim_product', 'unique', ['product_key']),
        ('dim_product', 'not_null', ['product_key', 'sku']),
        ('dim_product', 'accepted_values', ['category']),
        ('fct_sales', 'unique', ['sales_key']),
        ('fct_sales', 'not_null', ['sales_key', 'product_key', 'store_key', 'date_key', 'net_amount']),
        ('fct_sales', 'relationships', ['product_key', 'store_key', 'date_key']),
        ('fct_sales', 'non_negative', ['net_amount']),
        ('fct_inventory', 'unique', ['inventory_key']),
        ('fct_inventory', 'not_null', ['inventory_key', 'product_key', 'store_key', 'date_key', 'units_on_hand']),
        ('fct_inventory', 'relationships', ['product_key', 'store_key', 'date_key'])
    ) AS listed(model, check_name, column_names)
), counted AS (
    SELECT model, column_name, value, count(*) AS holders,
           bool_or(model LIKE 'dim%') OVER (PARTITION BY column_name, value) AS has_parent
    FROM cells
    GROUP BY model, column_name, value
)
SELECT model, column_name, check_name,
       coalesce(sum(CASE
           WHEN check_name = 'unique' AND value IS NOT NULL AND holders > 1 THEN 1
           WHEN check_name = 'not_null' AND value IS NULL THEN holders
           WHEN check_name = 'relationships' AND value IS NOT NULL AND NOT has_parent THEN holders
           WHEN check_name = 'accepted_values' AND value NOT IN ('oral_care', 'home_care', 'personal_care') THEN 1
           WHEN check_name = 'non_negative' AND value LIKE '-%' THEN holders
       END), 0)::BIGINT AS failures,
       failures = 0 AS passed
FROM checks LEFT JOIN counted USING (model, column_name)
GROUP BY model, column_name, check_name
