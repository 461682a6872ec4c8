-- uses: fct_sales, fct_sales_unified, fct_inventory
WITH facts AS (
    SELECT 'fct_sales' AS model, sales_key AS row_key, product_key, store_key, date_key,
           'net_amount' AS measure, net_amount::VARCHAR AS amount
    FROM fct_sales
    UNION ALL
    SELECT 'fct_sales_unified', sales_key, product_key, store_key, date_key, 'net_amount', net_amount::VARCHAR
    FROM fct_sales_unified
    UNION ALL
    SELECT 'fct_inventory', inventory_key, product_key, store_key, date_key, 'units_on_hand', units_on_hand::VARCHAR
    FROM fct_inventory
), cells AS (
    SELECT model, unnest(['product_key', 'store_key', 'date_key', measure]) AS column_name, row_key,
           unnest([product_key, store_key, date_key, amount]) AS value
    FROM facts
)
SELECT model, column_name, row_key FROM cells WHERE value IS NULL
