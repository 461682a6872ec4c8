WITH texts AS (
    SELECT DISTINCT message_id, try(decode(payload)) AS text FROM pos_messages
), objects AS MATERIALIZED (
    -- DuckDB also takes NaN, Infinity and trailing commas, which are not standard JSON.
    SELECT message_id, text
    FROM texts
    WHERE json_valid(text) AND regexp_matches(text, '^\s*\{')
        AND NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
), members AS (
    SELECT message_id, unnest(json_keys(text)) AS key, generate_subscripts(json_keys(text), 1) AS position,
           unnest(json_extract(text, '$.*')) AS member
    FROM objects
), last_members AS (
    SELECT message_id, key, json_type(member) AS kind, member ->> '$' AS text
    FROM members
    QUALIFY position = max(position) OVER (PARTITION BY message_id, key)
), typed AS (
    SELECT message_id, key, kind,
           CASE WHEN kind = 'VARCHAR' OR text SIMILAR TO '-?\d+' THEN text END AS identifier,
           CASE WHEN kind = 'BOOLEAN' THEN (text = 'true')::DOUBLE
                WHEN text SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AND isfinite(try_cast(text AS DOUBLE))
                THEN try_cast(text AS DOUBLE) END AS number,
           CASE WHEN text SIMILAR TO '[+-]?\d+' THEN try_cast(text AS BIGINT)
                WHEN kind != 'VARCHAR' THEN try_cast(trunc(number) AS BIGINT) END AS whole,
           CASE WHEN text SIMILAR TO '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?'
                THEN timezone('UTC', try_cast(
                    text || CASE WHEN regexp_matches(text, '(Z|[+-]\d\d:\d\d)$') THEN '' ELSE 'Z' END AS TIMESTAMPTZ))
           END AS instant
    FROM last_members
), events AS (
    SELECT message_id,
           max(identifier) FILTER (key = 'transaction_id') AS transaction_id,
           max(identifier) FILTER (key = 'store_id') AS store_id,
           max(identifier) FILTER (key = 'sku') AS sku,
           max(whole) FILTER (key = 'qty') AS qty,
           max(number) FILTER (key = 'price') AS price,
           max(instant) FILTER (key = 'event_ts') AS event_ts
    FROM typed
    GROUP BY message_id
    HAVING transaction_id IS NOT NULL AND store_id IS NOT NULL AND sku IS NOT NULL
        AND qty IS NOT NULL AND price IS NOT NULL
        AND (event_ts IS NOT NULL OR bool_or(key = 'event_ts' AND kind = 'NULL'))
)
SELECT message_id, publish_ts, qty IS NOT NULL AS is_valid, transaction_id, store_id, sku, qty, price, event_ts
FROM (SELECT message_id, timezone('UTC', publish_ts) AS publish_ts FROM pos_messages)
LEFT JOIN events USING (message_id)
