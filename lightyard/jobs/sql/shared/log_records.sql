SELECT * EXCLUDE (line_text) FROM log_lines WHERE logged_at IS NOT NULL
