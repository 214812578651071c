SELECT 'ofs' AS kind, device_id, polled_at, pos, port_in AS port1, port_out AS port2
FROM replied_pairs
UNION ALL BY NAME
SELECT 'wss' AS kind, * EXCLUDE (response_id)
FROM replied_readings
