WITH split AS (
    SELECT *, regexp_extract(line_text,
                             '(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) - ([A-Z]+) - (.*)$',
                             ['stamp', 'log_level', 'message']) AS record
    FROM controller_logs
), marked AS (
    SELECT *, regexp_extract(record.message,
                             '(?s)^(Start|Finish) Retrieving: ([^ ]+)( from (.*))?$',
                             ['phase', 'operation', 'suffix', 'name']) AS marker
    FROM split
)
SELECT log_file, line_no, controller_id, line_text,
       CAST(try_strptime(record.stamp, '%Y-%m-%d %H:%M:%S,%g') AS TIMESTAMP) AS logged_at,
       record.log_level AS log_level, record.message AS message,
       nullif(marker.phase, '') AS poll_phase, nullif(marker.operation, '') AS operation_name,
       CASE WHEN marker.suffix <> '' THEN marker.name END AS device_name
FROM marked
