-- Each version of each gas record, once.
SELECT DISTINCT flow_id, last_update_date_time, value_json, flow_status
FROM gas_flows
WHERE flow_id IS NOT NULL
