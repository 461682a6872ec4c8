-- uses: basket_items
WITH RECURSIVE found(transaction_id, items) AS (
    SELECT transaction_id, [sku] FROM basket_items QUALIFY count(*) OVER (PARTITION BY sku) >= 10
    UNION ALL
    SELECT transaction_id, list_append(items, sku)
    FROM found JOIN basket_items USING (transaction_id)
    WHERE sku > items[-1] AND len(items) < 4
    QUALIFY count(*) OVER (PARTITION BY items, sku) >= 10
), frequent AS (
    SELECT items, count(*) AS support FROM found GROUP BY ALL
), rules AS (
    SELECT list_filter(items, lambda item: item != consequent) AS others, consequent, support
    FROM (SELECT *, unnest(items) AS consequent FROM frequent WHERE len(items) > 1)
)
SELECT array_to_string(r.others, '|') AS antecedent, r.consequent, r.support AS basket_count,
       r.support / a.support AS confidence,
       confidence / (c.support / (SELECT count(DISTINCT transaction_id) FROM basket_items)) AS lift
FROM rules r
JOIN frequent a ON a.items = r.others
JOIN frequent c ON c.items = [r.consequent]
