-- uses: split_lines
WITH cells AS (
    SELECT line_id, feed, file_date, delivery, generate_subscripts(names, 1) AS position,
           unnest(names) AS column_name, unnest(types) AS declared_type,
           unnest(CASE WHEN is_content AND len(fields) = len(names) THEN fields END) AS value
    FROM split_lines
)
SELECT *, [
    CASE WHEN value SIMILAR TO '[+-]?\d+' AND try_cast(value AS BIGINT) IS NOT NULL THEN 'bigint' END,
    CASE WHEN value SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AND isfinite(try_cast(value AS DOUBLE))
         THEN 'double' END,
    CASE WHEN value SIMILAR TO '\d{4}-\d\d-\d\d' AND year(try_cast(value AS DATE)) > 0 THEN 'date' END,
    CASE WHEN value SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d'
              AND year(try_cast(value AS TIMESTAMP)) > 0 THEN 'timestamp' END,
    'string'] AS fitting_types,
    value IS NOT NULL AND NOT list_contains(fitting_types, declared_type) AS is_unfit
FROM cells
