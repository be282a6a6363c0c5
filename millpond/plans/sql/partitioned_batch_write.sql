-- The gas rows with one batch per run, after the newest batch has been loaded a second time.
SELECT
    (dense_rank() OVER (ORDER BY fetched_at) - 1)::INTEGER AS batch_id,
    if(fetched_at = max(fetched_at) OVER (), TIMESTAMP '2024-11-06', TIMESTAMP '2024-11-05') AS process_timestamp,
    line_id,
    flow_id,
    value_json
FROM gas_flows
ORDER BY batch_id
