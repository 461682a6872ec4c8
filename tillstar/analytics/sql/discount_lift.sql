-- uses: stg_sales_by_line
WITH daily AS (
    SELECT sku, avg((discount_amount > 0)::INT) >= 0.5 AS promo,
           sum(quantity) AS units, sum(discount_amount) AS discount
    FROM stg_sales_by_line
    WHERE quantity > 0 AND discount_amount IS NOT NULL AND year(sold_at) BETWEEN 2024 AND 2027
    GROUP BY sku, sold_at::DATE
)
SELECT sku, count(*) FILTER (promo) AS promo_days, count(*) FILTER (NOT promo) AS plain_days,
       coalesce(sum(units) FILTER (promo), 0)::BIGINT AS promo_units,
       coalesce(sum(units) FILTER (NOT promo), 0)::BIGINT AS plain_units,
       coalesce(sum(discount) FILTER (promo), 0) AS promo_discount,
       (promo_units / nullif(promo_days, 0)) / (plain_units / nullif(plain_days, 0)) AS lift
FROM daily
GROUP BY sku
