-- uses: sales_measures
SELECT sum(net_amount)::DOUBLE AS total_revenue, sum(quantity)::DOUBLE AS units_sold,
       sum(net_amount)::DOUBLE / count(net_amount) AS avg_order_value
FROM sales_measures
