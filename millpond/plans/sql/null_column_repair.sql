-- The nulls of each gas field per run, before and after the fields that hold nothing else are filled.
WITH runs AS (
    SELECT fetched_at, count(*) AS row_count, count(COLUMNS(* EXCLUDE (line_id, fetched_at)))
    FROM gas_flows
    GROUP BY fetched_at
)
SELECT
    fetched_at AT TIME ZONE 'UTC' AS fetched_at,
    column_name,
    row_count,
    row_count - filled AS nulls_before,
    if(filled = 0, 0, row_count - filled) AS nulls_after,
    filled = 0 AS repaired
FROM (UNPIVOT runs ON COLUMNS(* EXCLUDE (fetched_at, row_count)) INTO NAME column_name VALUE filled)
