-- The gas rows of the last week but one.
WITH weekly AS (
    SELECT *, dense_rank() OVER (ORDER BY date_trunc('week', fetched_at)) - 1 AS version
    FROM (SELECT * REPLACE (fetched_at AT TIME ZONE 'UTC' AS fetched_at) FROM gas_flows)
)
SELECT version, max(version) OVER () AS latest_version, line_id, fetched_at, flow_id, point_key, value_json, flow_status
FROM weekly
QUALIFY version = greatest(latest_version - 1, 0)
