-- uses: stg_sales_by_line
SELECT store_id, sku, sold_at::DATE AS sale_date,
       count(*) AS line_count, sum(quantity)::BIGINT AS units, sum(net_amount) AS net_amount
FROM stg_sales_by_line
WHERE store_id IS NOT NULL AND quantity IS NOT NULL AND year(sold_at) BETWEEN 2024 AND 2027
GROUP BY ALL
