WITH polls AS (
    SELECT DISTINCT topic, device_id, polled_at FROM decoded_messages
    WHERE topic IN ('OFS_telemetry', 'WSS_16000A_telemetry')
      AND device_id <> 0 AND polled_at IS NOT NULL
), gaps AS (
    SELECT *, epoch_us(polled_at - lag(polled_at)
                           OVER (PARTITION BY topic, device_id ORDER BY polled_at)) / 1e6 AS gap
    FROM polls
), runs AS (
    SELECT *, count(*) FILTER (gap > 120)
                  OVER (PARTITION BY topic, device_id ORDER BY polled_at) AS run
    FROM gaps
)
SELECT topic, device_id, min(polled_at) AS started_at, max(polled_at) AS ended_at,
       count(*) AS n_polls, count(*) FILTER (gap > 15 AND gap <= 120) AS n_stalls,
       avg(gap) FILTER (gap <= 120) AS mean_gap_seconds,
       max(gap) FILTER (gap <= 120) AS max_gap_seconds
FROM runs
GROUP BY topic, device_id, run
