-- uses: sales_measures
SELECT source_type, sum(net_amount)::DOUBLE AS net_amount, count(*) AS row_count
FROM sales_measures
GROUP BY ALL
