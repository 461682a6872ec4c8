-- uses: dim_product
SELECT category, count(*) AS row_count, count(DISTINCT sku) AS sku_count
FROM dim_product
WHERE category NOT IN ('oral_care', 'home_care', 'personal_care')
GROUP BY ALL
