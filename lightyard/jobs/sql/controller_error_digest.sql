WITH owned AS (
    SELECT *, max(line_no) FILTER (logged_at IS NOT NULL)
                  OVER (PARTITION BY log_file ORDER BY line_no) AS record_line
    FROM log_lines
), tails AS (
    SELECT log_file, record_line AS line_no, count(*) AS n_lines,
           arg_max(line_text, owned.line_no) FILTER (line_text <> '') AS last_line
    FROM owned
    WHERE logged_at IS NULL
    GROUP BY log_file, record_line
)
SELECT regexp_replace(coalesce(last_line, message), '[0-9]+', '#', 'g') AS signature,
       count(*) AS n_errors, count(DISTINCT controller_id) AS n_controllers,
       min(logged_at) AS first_at, max(logged_at) AS last_at,
       max(coalesce(n_lines, 0)) AS max_tail_lines
FROM log_records LEFT JOIN tails USING (log_file, line_no)
WHERE log_level IN ('ERROR', 'CRITICAL') OR message LIKE 'Error %'
GROUP BY ALL
