-- uses: timely_events
WITH totals AS (
    SELECT date_trunc('hour', event_ts) - to_hours(hours_back) AS window_start, sku, sum(qty)::BIGINT AS units
    FROM (SELECT *, unnest(range(6)) AS hours_back FROM timely_events)
    GROUP BY ALL
    HAVING units > 0
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY units DESC, sku) AS product_rank,
       sku, units
FROM totals
QUALIFY product_rank <= 5
