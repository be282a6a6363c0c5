-- When each registered source had last landed at 03:00 UTC on 5 November 2024.
WITH fetches AS (
    SELECT source_name, fetched_at FROM open_feeds
    UNION ALL SELECT source_name, fetched_at FROM landed_files
    UNION ALL SELECT 'gas_flows', fetched_at FROM gas_flows
    UNION ALL SELECT 'carbon_intensity', fetched_at FROM carbon_responses
    UNION ALL SELECT 'flood_forecast', fetched_at FROM flood_statements
    UNION ALL SELECT 'national_charge_points', fetched_at FROM charge_registry
    UNION ALL SELECT 'catalogue', fetched_at FROM catalogue_exports
    UNION ALL SELECT 'trade_barriers', fetched_at FROM trade_exports
),
in_time AS (
    SELECT source_name, fetched_at AT TIME ZONE 'UTC' AS moment
    FROM fetches
    WHERE moment <= TIMESTAMP '2024-11-05 03:00:00'
)
SELECT
    source_name,
    cadence,
    max(moment) AS last_fetched_at,
    count(DISTINCT moment::DATE) AS days_landed,
    coalesce(
        coalesce(max(moment), TIMESTAMP '-infinity') < TIMESTAMP '2024-11-05 03:00:00'
            - to_days(CASE cadence WHEN 'daily' THEN 1 WHEN 'weekly' THEN 7 WHEN 'monthly' THEN 31 END),
        false
    ) AS overdue
FROM feed_registry LEFT JOIN in_time USING (source_name)
GROUP BY source_name, cadence
