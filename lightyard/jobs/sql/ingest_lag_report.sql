WITH snapshots AS (
    SELECT 'ofs_profile' AS source_table, device_id, polled_at, min(created_at) AS stored_at
    FROM clean_pairs GROUP BY ALL
    UNION ALL
    SELECT 'wss_profile', device_id, polled_at, min(created_at)
    FROM clean_spectra GROUP BY ALL
), judged AS (
    SELECT *, epoch_us(stored_at - polled_at) / 1e6 AS seconds,
           stored_at > min(stored_at) OVER (PARTITION BY source_table, device_id
                                            ORDER BY polled_at DESC) AS overtaken
    FROM snapshots
)
SELECT source_table, date_trunc('hour', stored_at) AS hour_start, count(*) AS n_snapshots,
       count(*) FILTER (seconds > 60) AS n_late, count(*) FILTER (overtaken) AS n_out_of_order,
       avg(seconds) AS mean_lag_seconds, max(seconds) AS max_lag_seconds
FROM judged
GROUP BY ALL
