-- uses: described_sales
WITH weekly AS (
    SELECT sold_sku AS sku, category, date_trunc('week', sale_date)::DATE AS week_start,
           sum(quantity) AS units, sum(net_amount) AS net
    FROM described_sales
    WHERE is_reconciled AND sale_date IS NOT NULL AND net_amount IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT coalesce(now.week_start, was.week_start + 7) AS week_start,
           coalesce(now.category, was.category) AS category,
           coalesce(was.net, 0) AS previous_net, coalesce(now.net, 0) AS net,
           CASE WHEN now.units > 0 AND was.units > 0
                THEN (now.units - was.units) * was.net::DOUBLE / was.units END AS volume
    FROM weekly now FULL JOIN weekly was ON was.sku = now.sku AND was.week_start + 7 = now.week_start
)
SELECT week_start, category, sum(previous_net) AS previous_net,
       coalesce(sum(volume), 0) AS volume_effect,
       coalesce(sum(net - previous_net - volume), 0) AS price_effect,
       coalesce(sum(net - previous_net) FILTER (volume IS NULL), 0)::DOUBLE AS range_effect,
       sum(net) AS net_amount
FROM compared
WHERE week_start > (SELECT min(week_start) FROM weekly) AND week_start <= (SELECT max(week_start) FROM weekly)
GROUP BY ALL
