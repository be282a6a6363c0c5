-- The history of a table that each trade run has overwritten.
SELECT
    strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS timestamp,
    row_number() OVER (ORDER BY fetched_at) - 1 AS version,
    'WRITE' AS operation,
    'trade_barriers' AS userMetadata,
    'overwrite' AS mode,
    count(*) AS row_count
FROM trade_exports
GROUP BY fetched_at
ORDER BY version DESC
