-- uses: described_sales
SELECT CASE grouping(month_start, category, brand, store_id)
           WHEN 1 THEN 'month_category_brand' WHEN 3 THEN 'month_category' WHEN 6 THEN 'month_store'
           WHEN 7 THEN 'month' WHEN 14 THEN 'store' ELSE 'total' END AS grain,
       month_start, category, brand, store_id,
       count(*) AS row_count, sum(quantity)::BIGINT AS quantity, sum(net_amount) AS net_amount
FROM (SELECT *, date_trunc('month', sale_date)::DATE AS month_start FROM described_sales WHERE is_reconciled)
GROUP BY GROUPING SETS (
    (month_start, category, brand), (month_start, category), (month_start, store_id),
    (month_start), (store_id), ())
