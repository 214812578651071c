SELECT *, CAST(floor(frequency * 80 + 0.5) AS INTEGER) AS slot,
       CASE WHEN isfinite(attenuation) THEN attenuation END AS loss
FROM wss_profile
WHERE polled_at IS NOT NULL AND device_id <> 0 AND frequency BETWEEN 0 AND 1000
QUALIFY id = min(id) OVER (PARTITION BY device_id, polled_at, pos)
