-- The newest gas run, and the one that was newest at noon on 27 October 2024.
WITH chosen AS (
    SELECT 'latest' AS request, max(fetched_at) AS fetched_at FROM gas_flows
    UNION ALL
    SELECT 'as_of', max(fetched_at) FROM gas_flows WHERE fetched_at <= TIMESTAMPTZ '2024-10-27 12:00:00+00'
)
SELECT request, fetched_at AT TIME ZONE 'UTC' AS snapshot_ts, line_id, flow_id, point_key, period_from, value_json
FROM chosen JOIN gas_flows USING (fetched_at)
