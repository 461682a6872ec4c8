-- uses: line_fields
SELECT feed, file_date, delivery, column_name, count(value) AS value_count,
       CASE WHEN value_count = 0 THEN 'string'
            WHEN count(fitting_types[1]) = value_count THEN 'bigint'
            WHEN count(fitting_types[2]) = value_count THEN 'double'
            WHEN count(fitting_types[3]) = value_count THEN 'date'
            WHEN count(fitting_types[4]) = value_count THEN 'timestamp' ELSE 'string' END AS inferred_type,
       declared_type, count(*) FILTER (is_unfit) AS unfit_count, unfit_count > 0 AS drifted
FROM line_fields
GROUP BY feed, file_date, delivery, column_name, declared_type
