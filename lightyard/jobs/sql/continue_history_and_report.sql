WITH appended AS (
    SELECT target_table AS source_table, device_id, polled_at, pos, attenuation, true AS is_new,
           [coalesce(port_in, floor(frequency * 80 + 0.5)), coalesce(port_out, port_number)] AS route
    FROM storable_elements
    WHERE appended_at > ALL (SELECT max(created_at) FROM history_rows
                             WHERE source_table = target_table GROUP BY source_table)
      AND device_id <> 0 AND polled_at IS NOT NULL
      AND (target_table = 'ofs_profile' OR frequency BETWEEN 0 AND 1000)
    QUALIFY row_number() OVER (PARTITION BY target_table, device_id, polled_at, pos
                               ORDER BY appended_at, message_id) = 1
), readings AS (
    SELECT * FROM (
        SELECT * FROM appended
        UNION ALL
        SELECT 'ofs_profile', device_id, polled_at, pos, NULL, false, [port1, port2]
        FROM clean_pairs
        UNION ALL
        SELECT 'wss_profile', device_id, polled_at, pos, attenuation, false, [slot, port_number]
        FROM clean_spectra
    )
    QUALIFY is_new = min(is_new) OVER (PARTITION BY source_table, device_id, polled_at, pos)
), snapshots AS (
    SELECT source_table, device_id, polled_at, list_sort(list(DISTINCT route)) AS routes,
           routes <> lag(routes) OVER (PARTITION BY source_table, device_id ORDER BY polled_at)
               AS has_changed
    FROM readings
    GROUP BY source_table, device_id, polled_at
)
SELECT source_table, device_id, CAST(polled_at AS DATE) AS poll_date,
       count(DISTINCT polled_at) AS n_snapshots, count(*) AS n_readings,
       count(*) FILTER (is_new) AS n_new_readings,
       avg(attenuation) FILTER (isfinite(attenuation)) AS mean_attenuation,
       count(DISTINCT polled_at) FILTER (has_changed) AS n_changes
FROM readings JOIN snapshots USING (source_table, device_id, polled_at)
GROUP BY ALL
