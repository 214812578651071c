SELECT message_id, topic, device_id, polled_at,
       CASE WHEN devices.controller_id IS NULL THEN 'no_controller'
            WHEN message IS NULL THEN 'no_error_logged'
            ELSE 'poll_failed' END AS verdict,
       message AS error_message
FROM message_snapshots
LEFT JOIN devices USING (device_id)
LEFT JOIN log_records
    ON log_records.controller_id = devices.controller_id
    AND logged_at BETWEEN polled_at - INTERVAL 1 SECOND AND polled_at + INTERVAL 1 SECOND
    AND side = CASE WHEN starts_with(message, 'Error retrieving cross-connects:') THEN 'ofs'
                    WHEN starts_with(message, 'Error retrieving wsp_data:') THEN 'wss' END
WHERE n_elements = 0
QUALIFY row_number() OVER (PARTITION BY message_id
                           ORDER BY abs(epoch_us(logged_at - polled_at)), log_file, line_no) = 1
