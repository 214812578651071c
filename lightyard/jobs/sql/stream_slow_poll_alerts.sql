SELECT log_file, line_no, device_name, started_at,
       CASE next_phase WHEN 'Finish' THEN 'slow' WHEN 'Start' THEN 'abandoned'
                       ELSE 'pending' END AS alert_kind,
       duration_ms
FROM poll_starts
WHERE duration_ms IS NULL OR duration_ms > 2000
