SELECT time_bucket(INTERVAL 10 MINUTE, appended_at) AS window_start, topic,
       CASE WHEN topic NOT IN ('OFS_telemetry', 'WSS_16000A_telemetry') THEN 'stray_topic'
            WHEN msg_value IS NULL THEN 'no_value'
            WHEN envelope IS NULL THEN 'corrupt'
            WHEN profile IS NULL THEN 'no_profile'
            WHEN len(profile) = 0 THEN 'empty'
            ELSE 'ok' END AS verdict,
       count(*) AS n_messages,
       CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS n_bytes,
       max(epoch_us(appended_at - polled_at) / 1e6) AS max_delay_seconds
FROM decoded_messages
GROUP BY ALL
