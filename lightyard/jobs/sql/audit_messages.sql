SELECT message_id, topic, device_id, polled_at,
       CASE WHEN topic NOT IN ('OFS_telemetry', 'WSS_16000A_telemetry') THEN 'stray_topic'
            WHEN msg_value IS NULL THEN 'no_value'
            WHEN envelope IS NULL THEN 'corrupt'
            WHEN profile IS NULL THEN 'no_profile'
            WHEN len(profile) = 0 THEN 'empty'
            ELSE 'ok' END AS verdict,
       CASE WHEN verdict IN ('empty', 'ok') THEN CAST(len(profile) AS INTEGER) END AS n_elements,
       octet_length(msg_value) AS n_bytes
FROM decoded_messages
