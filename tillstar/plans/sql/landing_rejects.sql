-- uses: line_fields
SELECT line_id, feed, file_date, delivery, line_text,
       CASE WHEN fields IS NULL THEN 'syntax'
            WHEN len(fields) != len(names) THEN 'field_count'
            WHEN bad_column IS NOT NULL THEN 'bad_value' END AS reason,
       bad_column
FROM split_lines
LEFT JOIN (
    SELECT line_id, arg_min(column_name, position) AS bad_column FROM line_fields WHERE is_unfit GROUP BY ALL
) USING (line_id)
WHERE is_content AND reason IS NOT NULL
