-- uses: clean_sales
SELECT * EXCLUDE (load_date), quantity * unit_price - discount_amount AS net_amount
FROM clean_sales
QUALIFY row_number() OVER (
    PARTITION BY transaction_id, sku
    ORDER BY sold_at DESC NULLS LAST, store_id, quantity, unit_price, discount_amount) = 1
