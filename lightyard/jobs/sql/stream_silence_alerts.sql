WITH heard AS (
    SELECT DISTINCT device_id, appended_at FROM decoded_messages
    WHERE topic IN ('OFS_telemetry', 'WSS_16000A_telemetry')
)
SELECT device_id, appended_at AS last_heard_at,
       lead(appended_at) OVER (PARTITION BY device_id ORDER BY appended_at) AS resumed_at,
       epoch_us(coalesce(resumed_at, max(appended_at) OVER ()) - appended_at) / 1e6
           AS silent_seconds
FROM heard
QUALIFY silent_seconds > 60 AND device_id <> 0
