-- uses: stg_sales, dim_product
SELECT s.transaction_id, s.sku, s.sold_at, p.product_key, p.brand, p.category, p.pack_size,
       coalesce(NOT p.is_current, false) AS restated
FROM stg_sales s
LEFT JOIN dim_product p
    ON p.sku = s.sku AND p.valid_from <= s.sold_at AND s.sold_at < coalesce(p.valid_to, 'infinity')
