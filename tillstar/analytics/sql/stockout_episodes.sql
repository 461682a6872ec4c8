-- uses: usable_counts
WITH out_days AS (
    SELECT *, snapshot_date - (row_number() OVER (PARTITION BY store_id, sku ORDER BY snapshot_date))::INT AS run
    FROM usable_counts
    WHERE units_on_hand <= 0
), runs AS (
    SELECT store_id, sku, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date,
           count(*) AS days_out, max(units_in_transit) AS max_in_transit
    FROM out_days
    GROUP BY store_id, sku, run
)
SELECT r.*,
       CASE WHEN min(c.snapshot_date) = min(r.end_date) + 1 THEN 'restocked'
            WHEN count(c.snapshot_date) > 0 THEN 'gap' ELSE 'open' END AS outcome
FROM runs r
LEFT JOIN usable_counts c ON c.store_id = r.store_id AND c.sku = r.sku AND c.snapshot_date > r.end_date
GROUP BY ALL
