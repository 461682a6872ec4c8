-- uses: clean_pos
SELECT *
FROM clean_pos
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY sold_at DESC NULLS LAST, store_id, sku, quantity, unit_price) = 1
