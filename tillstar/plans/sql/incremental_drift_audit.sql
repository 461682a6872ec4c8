-- uses: fct_sales_incremental, fct_sales
SELECT sales_key,
       CASE WHEN i.sales_key IS NULL THEN 'missing'
            WHEN r.sales_key IS NULL THEN 'leftover'
            WHEN (i.store_key, i.date_key, i.sold_at, i.quantity, i.gross_amount, i.discount_amount, i.net_amount)
                IS DISTINCT FROM
                (r.store_key, r.date_key, r.sold_at, r.quantity, r.gross_amount, r.discount_amount, r.net_amount)
                THEN 'stale_values'
            WHEN i.product_key IS DISTINCT FROM r.product_key THEN 'stale_product' END AS drift,
       i.net_amount AS incremental_net, r.net_amount AS rebuilt_net
FROM fct_sales_incremental i FULL JOIN fct_sales r USING (sales_key)
WHERE drift IS NOT NULL
