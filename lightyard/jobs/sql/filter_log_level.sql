SELECT sink, log_file, line_no, logged_at, log_level, level_rank, message
FROM log_records
JOIN (VALUES ('DEBUG', 10), ('INFO', 20), ('WARNING', 30), ('ERROR', 40), ('CRITICAL', 50))
    AS levels (log_level, level_rank) USING (log_level)
JOIN (VALUES ('console', 10), ('file', 20)) AS sinks (sink, minimum) ON level_rank >= minimum
