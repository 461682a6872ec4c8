-- uses: described_sales
SELECT product_name, sku, brand, sum(quantity)::DOUBLE AS quantity, sum(net_amount)::DOUBLE AS net_amount
FROM described_sales
GROUP BY ALL
ORDER BY net_amount DESC NULLS LAST, product_name, sku, brand
LIMIT 10
