-- uses: described_sales
SELECT category, sum(net_amount)::DOUBLE AS net_amount
FROM described_sales
GROUP BY ALL
ORDER BY net_amount DESC NULLS LAST, category
