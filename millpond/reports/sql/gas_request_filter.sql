-- For each run, how many rows match the daily request and why the others do not.
WITH dated AS (
    SELECT
        * REPLACE (fetched_at AT TIME ZONE 'UTC' AS fetched_at),
        CASE WHEN regexp_full_match(
            period_from,
            '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:[0-5]\d)?)?'
        ) THEN try_cast(left(period_from, 10) AS DATE) END AS gas_day
    FROM gas_flows
)
SELECT
    fetched_at,
    CASE
        WHEN (indicator_name = 'Physical Flow' AND period_type = 'day' AND data_set = '1') IS NOT TRUE
            THEN 'other_measure'
        WHEN (operator_key || point_key || direction_key IN (SELECT point_direction FROM gas_watchlist)) IS NOT TRUE
            THEN 'not_watched'
        WHEN gas_day IS NULL THEN 'no_gas_day'
        WHEN gas_day < fetched_at::DATE - 7 THEN 'too_old'
        WHEN gas_day > fetched_at::DATE THEN 'future'
        ELSE 'requested'
    END AS outcome,
    count(*) AS row_count,
    count(DISTINCT point_key) AS points
FROM dated
GROUP BY 1, 2
