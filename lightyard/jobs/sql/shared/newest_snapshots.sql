SELECT * FROM message_snapshots
QUALIFY polled_at = max(polled_at) OVER (PARTITION BY side, device_id)
