SELECT message_id, topic, appended_at, device_id, polled_at,
       CASE topic WHEN 'OFS_telemetry' THEN 'ofs' ELSE 'wss' END AS side,
       CAST(len(profile) AS INTEGER) AS n_elements
FROM decoded_messages
WHERE topic IN ('OFS_telemetry', 'WSS_16000A_telemetry')
  AND device_id <> 0 AND polled_at IS NOT NULL AND profile IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, device_id, polled_at
                           ORDER BY appended_at, message_id) = 1
