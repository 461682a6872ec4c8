-- uses: fct_sales
SELECT sales_key, net_amount FROM fct_sales WHERE net_amount < 0
