SELECT log_file, line_no, controller_id, logged_at,
       lag(logged_at) OVER (PARTITION BY log_file ORDER BY line_no) AS previous_logged_at,
       epoch_us(logged_at - previous_logged_at) / 1e6 AS step_seconds
FROM log_records
QUALIFY step_seconds < 0
