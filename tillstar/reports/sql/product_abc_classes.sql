-- uses: described_sales
WITH earning AS (
    SELECT sku, sum(net_amount) AS revenue
    FROM described_sales
    WHERE is_reconciled AND sku IS NOT NULL
    GROUP BY ALL
    HAVING revenue > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS product_rank,
           sum(revenue) OVER best_first AS earned, sum(revenue) OVER () AS total
    FROM earning
    WINDOW best_first AS (ORDER BY revenue DESC, sku)
)
SELECT sku, revenue AS net_amount, product_rank, earned::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN 100 * (earned - revenue) < 80 * total THEN 'A'
            WHEN 100 * (earned - revenue) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
