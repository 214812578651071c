WITH snapshots AS (
    SELECT device_id, polled_at, list(DISTINCT port1) AS ports FROM clean_pairs GROUP BY ALL
), days AS (
    SELECT device_id, CAST(polled_at AS DATE) AS poll_date, count(*) AS n_snapshots,
           avg(len(ports)) AS mean_load, CAST(max(len(ports)) AS INTEGER) AS peak_load,
           list_distinct(flatten(list(ports))) AS used
    FROM snapshots
    GROUP BY ALL
)
SELECT days.* EXCLUDE (used), CAST(len(used) AS INTEGER) AS n_ports_used,
       peak_load / port_count AS peak_utilization,
       CAST(len([p FOR p IN generate_series(1, port_count) IF NOT list_contains(used, p)])
            AS INTEGER) AS n_idle_ports
FROM days LEFT JOIN devices ON devices.device_id = days.device_id AND port_count >= 1
