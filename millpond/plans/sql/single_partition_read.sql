-- The fault rows of the fourth day.
SELECT
    row_id,
    (dense_rank() OVER (ORDER BY fetched_at::DATE) - 1)::INTEGER AS batch_id,
    fetched_at,
    incidentreference,
    powercuttype,
    nocustomeraffected,
    postcodesaffected
FROM (SELECT * REPLACE (fetched_at AT TIME ZONE 'UTC' AS fetched_at) FROM fault_rows)
QUALIFY batch_id = 3
