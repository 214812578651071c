WITH judged AS (
    SELECT *, id - lag(id) OVER (PARTITION BY source_table ORDER BY id) AS id_step,
           min(id) OVER (PARTITION BY source_table, device_id, polled_at, pos) AS first_id
    FROM history_rows LEFT JOIN devices USING (device_id)
)
SELECT source_table, CAST(created_at AS DATE) AS load_date, count(*) AS n_rows,
       count(DISTINCT batch_id) AS n_batches,
       count(*) FILTER (polled_at IS NULL) AS n_no_time,
       count(*) FILTER (device_id = 0) AS n_no_device,
       count(*) FILTER (device_id <> 0 AND kind IS NULL) AS n_unknown_device,
       count(*) FILTER (device_id <> 0 AND polled_at IS NOT NULL AND id > first_id) AS n_repeats,
       count(*) FILTER (id_step > 1) AS n_id_gaps
FROM judged
GROUP BY ALL
