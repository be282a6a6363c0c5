-- The current version of each gas record.
WITH versions AS (
    SELECT
        * REPLACE (fetched_at AT TIME ZONE 'UTC' AS fetched_at),
        CASE WHEN regexp_full_match(
            last_update_date_time,
            '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:[0-5]\d)?)?'
        ) THEN try_cast(regexp_replace(last_update_date_time, '^(.{16})([Z+-])', '\1:00\2') AS TIMESTAMPTZ) END AS instant
    FROM gas_flows
    WHERE flow_id IS NOT NULL
)
SELECT
    flow_id,
    line_id,
    value_json,
    flow_status,
    instant AT TIME ZONE 'UTC' AS updated_at,
    min(fetched_at) OVER (PARTITION BY flow_id) AS first_fetched_at,
    max(fetched_at) OVER (PARTITION BY flow_id) AS last_fetched_at
FROM versions
QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY instant DESC NULLS LAST, fetched_at DESC, line_id DESC) = 1
