-- uses: described_sales
SELECT sale_date, source_type, category,
       count(*) AS row_count, sum(quantity)::BIGINT AS quantity, sum(net_amount) AS net_amount
FROM described_sales
GROUP BY ALL
