WITH edges AS (
    SELECT *, (lag(slot) OVER by_slot = slot - 1
               AND lag(port_number) OVER by_slot = port_number) IS NOT TRUE AS opens
    FROM slot_settings
    WINDOW by_slot AS (PARTITION BY device_id, polled_at ORDER BY slot)
), numbered AS (
    SELECT *, count(*) FILTER (opens)
                  OVER (PARTITION BY device_id, polled_at ORDER BY slot) AS channel
    FROM edges
)
SELECT device_id, polled_at, min(slot) AS first_slot, max(slot) AS last_slot, port_number,
       (first_slot + last_slot) / 160 AS center_thz, count(*) * 12.5::DOUBLE AS width_ghz,
       avg(loss) AS mean_attenuation, max(loss) AS max_attenuation
FROM numbered
GROUP BY device_id, polled_at, port_number, channel
