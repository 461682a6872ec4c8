-- uses: counted_days
WITH RECURSIVE positions AS (
    SELECT store_id, sku, count(*) AS days, greatest(sum(units), 0)::BIGINT AS units
    FROM counted_days
    WHERE units_on_hand > 0
    GROUP BY ALL
), fitted(iteration, store_id, performance_index) AS (
    SELECT DISTINCT 0, store_id, 1::DOUBLE FROM positions
    UNION ALL
    SELECT iteration + 1, store_id, coalesce(sum(units) / nullif(sum(days * rate), 0), 0)
    FROM (
        SELECT *, coalesce(sum(units) OVER of_sku / nullif(sum(days * performance_index) OVER of_sku, 0), 0) AS rate
        FROM positions JOIN fitted USING (store_id)
        WHERE iteration < 10
        WINDOW of_sku AS (PARTITION BY sku)
    )
    GROUP BY iteration, store_id
)
SELECT store_id, count(*) AS position_count, sum(days)::BIGINT AS stocked_days, sum(units)::BIGINT AS units,
       performance_index
FROM positions JOIN fitted USING (store_id)
WHERE iteration = 10
GROUP BY ALL
