-- uses: counted_days
SELECT store_id, sku,
       count(*) FILTER (units_on_hand > 0) AS stocked_days,
       count(*) FILTER (units_on_hand <= 0) AS out_days,
       (sum(units) FILTER (units_on_hand > 0))::BIGINT AS stocked_units,
       (sum(units) FILTER (units_on_hand <= 0))::BIGINT AS out_units,
       greatest((out_days * stocked_units - out_units * stocked_days) / stocked_days, 0) AS lost_units
FROM counted_days
GROUP BY store_id, sku
HAVING stocked_days > 0 AND out_days > 0
