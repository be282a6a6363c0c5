-- The filled and missing cells of each column of the fault rows, week by week.
WITH weeks AS (
    SELECT date_trunc('week', fetched_at AT TIME ZONE 'UTC') AS week, count(*) AS row_count, count(COLUMNS(*))
    FROM fault_rows
    GROUP BY 1
),
cells AS (UNPIVOT weeks ON COLUMNS(* EXCLUDE (week, row_count)) INTO NAME column_name VALUE non_null),
declared AS (SELECT column_name, column_type, row_number() OVER () AS ordinal FROM (DESCRIBE fault_rows))
SELECT
    dense_rank() OVER (ORDER BY week) - 1 AS version,
    column_name,
    ordinal::INTEGER AS ordinal,
    CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' ELSE 'timestamp' END AS data_type,
    row_count,
    non_null,
    row_count - non_null AS missing,
    week = max(week) OVER () AS is_latest
FROM cells JOIN declared USING (column_name)
