-- uses: described_sales
SELECT store_id, row_number() OVER (PARTITION BY store_id ORDER BY net_amount DESC, sku) AS product_rank,
       sku, product_name, quantity, net_amount
FROM (
    SELECT store_id, sku, product_name, sum(quantity)::BIGINT AS quantity, sum(net_amount) AS net_amount
    FROM described_sales
    WHERE is_reconciled AND store_id IS NOT NULL AND sku IS NOT NULL AND net_amount IS NOT NULL
    GROUP BY ALL
)
QUALIFY product_rank <= 10
