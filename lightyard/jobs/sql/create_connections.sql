SELECT device_id, port_in, 'existing' AS effect, port_out, CAST(NULL AS BIGINT) AS seq
FROM connection_state
UNION ALL
SELECT device_id, port_in, if(old.port_out IS NULL, 'created', 'conflict'), plan_lines.port_out, seq
FROM plan_lines LEFT JOIN connection_state AS old USING (device_id, port_in)
WHERE is_valid
QUALIFY seq = min(seq) OVER (PARTITION BY device_id, port_in)
