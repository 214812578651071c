SELECT message_id, pos, topic, device_id, polled_at,
       CASE WHEN topic <> 'OFS_telemetry' THEN 'frequency'
            WHEN port_in IS NOT NULL THEN 'port_out'
            WHEN port_out IS NOT NULL THEN 'port_in'
            ELSE 'port_in,port_out' END AS missing_fields
FROM message_elements
WHERE topic = 'OFS_telemetry' AND (port_in IS NULL OR port_out IS NULL)
   OR topic = 'WSS_16000A_telemetry' AND port_number > 0 AND frequency IS NULL
