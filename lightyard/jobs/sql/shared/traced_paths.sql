WITH totals AS (
    SELECT origin, max(n_visited) AS n_visited,
           coalesce(sum(loss_db) FILTER (isfinite(loss_db)), 0) AS total_db,
           count(to_device) - count(*) FILTER (isfinite(loss_db)) AS n_without_loss
    FROM walks
    WHERE is_path
    GROUP BY ALL
)
SELECT start_device, start_port, CAST(n_visited AS INTEGER) AS n_hops,
       CASE WHEN successor IS NOT NULL THEN 'loop'
            WHEN to_device IS NOT NULL THEN 'fiber'
            ELSE 'open' END AS ending,
       CASE ending WHEN 'fiber' THEN to_device WHEN 'open' THEN device_id END AS end_device,
       CASE ending WHEN 'fiber' THEN to_port WHEN 'open' THEN port_out END AS end_port,
       total_db AS loss_db, CAST(n_without_loss AS INTEGER) AS n_unmeasured
FROM totals JOIN walks USING (origin, n_visited)
