WITH readings AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, polled_at) - to_minutes(unnest([0, 5])) AS window_start
    FROM storable_elements SEMI JOIN message_snapshots USING (message_id)
    WHERE target_table = 'wss_profile' AND isfinite(attenuation)
      AND abs(epoch_us(appended_at - polled_at)) <= 600e6
)
SELECT device_id, port_number, window_start, count(*) AS n_readings,
       min(attenuation) AS min_attenuation, avg(attenuation) AS mean_attenuation,
       max(attenuation) AS max_attenuation
FROM readings
GROUP BY ALL
