-- uses: stg_sales_by_line
WITH daily AS (
    SELECT sku, sum(quantity)::BIGINT AS units, sum(quantity * unit_price) AS value, value::DOUBLE / units AS price
    FROM stg_sales_by_line
    WHERE quantity > 0 AND unit_price > 0 AND year(sold_at) BETWEEN 2024 AND 2027
    GROUP BY sku, sold_at::DATE
)
SELECT sku, count(*) AS day_count, regr_slope(ln(units), ln(price)) AS elasticity,
       regr_intercept(ln(units), ln(price)) AS intercept, pow(corr(ln(units), ln(price)), 2) AS r_squared
FROM daily
GROUP BY sku
HAVING day_count >= 10 AND min(units) < max(units)
    AND 100 * arg_max(value, price) * arg_min(units, price) > 101 * arg_min(value, price) * arg_max(units, price)
