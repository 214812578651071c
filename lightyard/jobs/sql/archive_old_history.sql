WITH latest AS (
    SELECT 'ofs_profile' AS source_table, device_id, max(polled_at) AS last_poll
    FROM clean_pairs GROUP BY device_id
    UNION ALL
    SELECT 'wss_profile', device_id, max(polled_at) FROM clean_spectra GROUP BY device_id
), dated AS (
    SELECT *, CAST(coalesce(polled_at, created_at) AS DATE) AS row_date,
           CAST(max(created_at) OVER (PARTITION BY source_table) AS DATE) - row_date AS age
    FROM history_rows LEFT JOIN latest USING (source_table, device_id)
)
SELECT source_table, CASE WHEN age < 3 OR polled_at = last_poll THEN 'live' ELSE 'archive' END AS tier,
       device_id, row_date, count(*) AS n_rows, min(id) AS min_id, max(id) AS max_id
FROM dated
GROUP BY ALL
