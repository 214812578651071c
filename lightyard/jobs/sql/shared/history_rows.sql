SELECT 'ofs_profile' AS source_table, id, device_id, polled_at, pos, batch_id, created_at
FROM ofs_profile
UNION ALL
SELECT 'wss_profile', id, device_id, polled_at, pos, batch_id, created_at
FROM wss_profile
