-- What a table holds after the newer fault rows have been written to it in each mode.
WITH cases (mode, existed, outcome, version, has_old, has_new) AS (
    VALUES
        ('append', false, 'written', 0, false, true),
        ('overwrite', false, 'written', 0, false, true),
        ('ignore', false, 'written', 0, false, true),
        ('error', false, 'written', 0, false, true),
        ('append', true, 'written', 1, true, true),
        ('overwrite', true, 'written', 1, false, true),
        ('ignore', true, 'skipped', 0, true, false),
        ('error', true, 'refused', 0, true, false)
)
SELECT
    mode,
    existed,
    outcome,
    version::BIGINT AS version,
    count(row_id) AS row_count,
    min(row_id) AS min_row_id,
    max(row_id) AS max_row_id
FROM cases LEFT JOIN fault_rows ON if(fetched_at < TIMESTAMPTZ '2024-10-21 00:00:00+00', has_old, has_new)
GROUP BY ALL
