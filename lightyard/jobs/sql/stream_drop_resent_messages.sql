SELECT message_id, topic, appended_at, device_id, polled_at
FROM decoded_messages
WINDOW copies AS (PARTITION BY topic, msg_key, msg_value ORDER BY appended_at, message_id)
QUALIFY (lag(appended_at) OVER copies >= appended_at - INTERVAL 6 HOUR) IS NOT TRUE
