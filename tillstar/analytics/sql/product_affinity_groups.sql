-- uses: joint_purchases
WITH RECURSIVE skus AS (
    SELECT sku, count(*) AS baskets FROM basket_items GROUP BY ALL
), links AS (
    SELECT j.sku, j.other
    FROM joint_purchases j JOIN skus a ON a.sku = j.sku JOIN skus b ON b.sku = j.other
    WHERE j.baskets >= 3 AND 200 * j.baskets >= a.baskets + b.baskets - j.baskets
), reached(sku, origin) AS (
    SELECT sku, sku FROM skus
    UNION
    SELECT other, origin FROM reached JOIN links USING (sku) WHERE origin < other
), members AS (
    SELECT sku, min(origin) AS group_sku FROM reached GROUP BY ALL
)
SELECT sku, group_sku, count(*) OVER (PARTITION BY group_sku) AS group_size,
       (SELECT count(*) FROM links WHERE links.sku = members.sku) AS link_count
FROM members
