-- uses: stg_sales_by_line
WITH medians AS (
    SELECT sku, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM stg_sales_by_line
    WHERE unit_price IS NOT NULL
    GROUP BY sku
    HAVING count(*) >= 10
)
SELECT transaction_id, sku, store_id, unit_price, median_price,
       CASE WHEN unit_price > 3 * median_price THEN 'high' ELSE 'low' END AS direction
FROM stg_sales_by_line JOIN medians USING (sku)
WHERE unit_price > 3 * median_price OR 3 * unit_price < median_price
