SELECT log_file, line_no, controller_id, operation_name, device_name, logged_at AS started_at,
       lead(poll_phase) OVER in_file AS next_phase,
       CASE WHEN next_phase = 'Finish' THEN lead(logged_at) OVER in_file END AS finished_at,
       epoch_ms(finished_at) - epoch_ms(started_at) AS duration_ms
FROM log_records
WHERE poll_phase IS NOT NULL
WINDOW in_file AS (PARTITION BY log_file, operation_name, device_name ORDER BY line_no)
QUALIFY poll_phase = 'Start'
