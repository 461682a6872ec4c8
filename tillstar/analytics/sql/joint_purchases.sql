-- uses: basket_items
SELECT a.sku, b.sku AS other, count(*) AS baskets
FROM basket_items a JOIN basket_items b ON a.transaction_id = b.transaction_id AND a.sku != b.sku
GROUP BY ALL
