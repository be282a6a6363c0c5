-- The first 100 gas rows, newest run first.
SELECT row_number() OVER (ORDER BY fetched_at DESC, line_id)::INTEGER AS row_no, *
FROM (SELECT * REPLACE (fetched_at AT TIME ZONE 'UTC' AS fetched_at) FROM gas_flows)
QUALIFY row_no <= 100
ORDER BY row_no
