SELECT * FROM ofs_profile
WHERE polled_at IS NOT NULL AND device_id <> 0
QUALIFY id = min(id) OVER (PARTITION BY device_id, polled_at, pos)
