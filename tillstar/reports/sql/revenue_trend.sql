-- uses: described_sales
SELECT sale_date::VARCHAR AS date, sum(net_amount)::DOUBLE AS net_amount
FROM described_sales
GROUP BY ALL
ORDER BY date NULLS FIRST
