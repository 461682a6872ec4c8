-- uses: clean_sales
SELECT * EXCLUDE (load_date)
FROM clean_sales
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY sold_at DESC NULLS LAST, store_id, sku, quantity, unit_price, discount_amount) = 1
