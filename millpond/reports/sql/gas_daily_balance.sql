-- Entry, exit and net flow per point and gas day, from the latest version of each record.
WITH flows AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(
            period_from,
            '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:[0-5]\d)?)?'
        ) THEN try_cast(left(period_from, 10) AS DATE) END AS gas_day,
        CASE WHEN regexp_full_match(
            last_update_date_time,
            '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:[0-5]\d)?)?'
        ) THEN try_cast(regexp_replace(last_update_date_time, '^(.{16})([Z+-])', '\1:00\2') AS TIMESTAMPTZ) END AS updated_at,
        CASE WHEN regexp_full_match(value_json, '[+-]?\d{1,15}|"[+-]?\d{1,15}"')
            THEN try_cast(trim(value_json, '"') AS BIGINT) END AS amount
    FROM gas_flows
    WHERE indicator_name = 'Physical Flow' AND period_type = 'day' AND data_set = '1'
        AND operator_key IS NOT NULL AND point_key IS NOT NULL AND direction_key IN ('entry', 'exit')
),
kept AS (
    SELECT *
    FROM flows
    WHERE gas_day IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY operator_key, point_key, direction_key, gas_day
        ORDER BY updated_at DESC NULLS LAST, fetched_at DESC, line_id DESC
    ) = 1
)
SELECT
    point_key,
    gas_day,
    coalesce(sum(amount) FILTER (direction_key = 'entry'), 0)::BIGINT AS entry_amount,
    coalesce(sum(amount) FILTER (direction_key = 'exit'), 0)::BIGINT AS exit_amount,
    entry_amount - exit_amount AS net_amount,
    count(*) AS series_count,
    count(*) - count(amount) AS without_amount
FROM kept
GROUP BY point_key, gas_day
