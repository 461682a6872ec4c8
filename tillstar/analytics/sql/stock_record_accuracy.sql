-- uses: usable_counts
WITH found AS (
    SELECT store_id, upper(regexp_replace(sku, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS sku,
           audit_date AS snapshot_date, max(units_found) AS found
    FROM shelf_audits
    WHERE units_found >= 0
    GROUP BY 1, 2, 3
), shelves AS (
    SELECT *, greatest(units_on_hand, 0) AS booked
    FROM found JOIN usable_counts USING (store_id, sku, snapshot_date)
    WHERE units_on_hand != 99999
)
SELECT store_id, date_trunc('week', snapshot_date)::DATE AS week_start, count(*) AS audited_shelves,
       count(*) FILTER (found = booked) AS exact_shelves,
       count(*) FILTER (found = 0 AND booked > 0) AS phantom_shelves,
       coalesce(sum(booked - found) FILTER (booked > found), 0)::BIGINT AS missing_units,
       coalesce(sum(found - booked) FILTER (booked < found), 0)::BIGINT AS surplus_units,
       avg((found = booked)::INT) AS accuracy
FROM shelves
GROUP BY ALL
