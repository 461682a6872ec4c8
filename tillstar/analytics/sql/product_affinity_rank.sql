-- uses: joint_purchases
WITH RECURSIVE nodes AS (
    SELECT sku, sum(baskets)::BIGINT AS strength, count(*) OVER () AS node_count FROM joint_purchases GROUP BY sku
), scores(iteration, sku, score) AS (
    SELECT 0, sku, 1 / node_count FROM nodes
    UNION ALL
    SELECT iteration + 1, other, 0.15 / node_count + 0.85 * sum(score * baskets / strength)
    FROM scores JOIN nodes USING (sku) JOIN joint_purchases USING (sku)
    WHERE iteration < 20
    GROUP BY iteration, other, node_count
)
SELECT sku, strength, score FROM scores JOIN nodes USING (sku) WHERE iteration = 20
