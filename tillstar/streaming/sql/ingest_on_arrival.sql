-- uses: loaded_lines
WITH rejected AS (
    SELECT feed, file_date, delivery, count(*) AS lines FROM landing_rejects GROUP BY ALL
)
SELECT f.feed, f.file_date, f.delivery, count(l.feed) AS loaded_rows, coalesce(r.lines, 0) AS rejected_rows,
       count(DISTINCT l.sku) AS distinct_skus,
       coalesce(sum(coalesce(l.qty, l.units_on_hand, l.pack_size)), 0)::BIGINT AS unit_total
FROM (SELECT DISTINCT feed, file_date, delivery FROM split_lines WHERE in_force) f
LEFT JOIN rejected r USING (feed, file_date, delivery)
LEFT JOIN loaded_lines l ON l.feed = f.feed AND l.load_date = f.file_date
GROUP BY ALL
