-- The gas rows in landing order, cut into batches of 2,000.
SELECT batch_number, count(*) AS row_count, min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM (SELECT line_id, (row_number() OVER (ORDER BY line_id) - 1) // 2000 + 1 AS batch_number FROM gas_flows)
GROUP BY batch_number
