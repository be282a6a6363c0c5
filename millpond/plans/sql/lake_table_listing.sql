-- One table per feed, each overwritten by every run.
SELECT
    source_name AS table_name,
    count(*) - 1 AS latest_version,
    arg_max(responses, fetched_at) AS row_count,
    max(fetched_at) AT TIME ZONE 'UTC' AS fetched_at
FROM (SELECT source_name, fetched_at, count(*) AS responses FROM open_feeds GROUP BY ALL)
GROUP BY source_name
