-- The stretches of days for which a watched series never got an amount.
WITH flows AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(
            period_from,
            '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:[0-5]\d)?)?'
        ) THEN try_cast(left(period_from, 10) AS DATE) END AS gas_day,
        CASE WHEN regexp_full_match(value_json, '[+-]?\d{1,15}|"[+-]?\d{1,15}"')
            THEN try_cast(trim(value_json, '"') AS BIGINT) END AS amount
    FROM gas_flows
    WHERE indicator_name = 'Physical Flow' AND period_type = 'day' AND data_set = '1'
        AND operator_key || point_key || direction_key IN (SELECT point_direction FROM gas_watchlist)
),
steps AS (
    SELECT *, lead(gas_day) OVER (PARTITION BY operator_key, point_key, direction_key ORDER BY gas_day) AS next_day
    FROM flows
    WHERE gas_day IS NOT NULL AND amount IS NOT NULL
)
SELECT
    operator_key,
    point_key,
    direction_key,
    gas_day + 1 AS gap_start,
    next_day - 1 AS gap_end,
    (next_day - gas_day - 1)::INTEGER AS gap_days
FROM steps
WHERE next_day > gas_day + 1
