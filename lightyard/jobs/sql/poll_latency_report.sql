WITH days AS (
    SELECT controller_id, coalesce(device_name, '') AS device_name,
           CAST(started_at AS DATE) AS poll_date, count(*) AS n_polls,
           count(*) FILTER (duration_ms IS NULL) AS n_open,
           count(*) FILTER (duration_ms < 0) AS n_negative,
           list(duration_ms ORDER BY duration_ms) FILTER (duration_ms >= 0) AS ms
    FROM poll_starts
    GROUP BY ALL
)
SELECT * EXCLUDE (ms), ms[1] AS min_ms, ms[(50 * len(ms) + 99) // 100] AS p50_ms,
       ms[(95 * len(ms) + 99) // 100] AS p95_ms, ms[-1] AS max_ms, list_avg(ms) AS mean_ms
FROM days
