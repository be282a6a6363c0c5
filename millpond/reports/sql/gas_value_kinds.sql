-- The JSON kinds that each run delivered as its quantity.
WITH lines AS (
    SELECT DISTINCT
        line_id,
        fetched_at AT TIME ZONE 'UTC' AS fetched_at,
        CASE
            WHEN value_json IS NULL THEN 'null'
            WHEN NOT json_valid(value_json) THEN 'invalid'
            WHEN regexp_full_match(value_json, '\s*-?\d+\s*') THEN 'integer'
            WHEN json_type(value_json) = 'DOUBLE' THEN 'float'
            WHEN json_type(value_json) = 'VARCHAR' THEN 'string'
            ELSE lower(json_type(value_json))
        END AS kind,
        CASE WHEN regexp_full_match(value_json, '[+-]?\d{1,15}|"[+-]?\d{1,15}"')
            THEN try_cast(trim(value_json, '"') AS BIGINT) END AS amount
    FROM gas_flows
)
SELECT
    fetched_at,
    kind,
    kind IN ('integer', 'string', 'null') AS allowed,
    count(*) AS row_count,
    count(amount) AS with_amount,
    min(line_id) AS first_line_id
FROM lines
GROUP BY fetched_at, kind
