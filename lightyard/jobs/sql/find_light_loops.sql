WITH rings AS (
    SELECT origin, count(*) AS n FROM walks
    GROUP BY ALL
    HAVING bool_or(successor = origin) AND min(hop) = origin
)
SELECT device_id, port_in, start_device AS ring_device, start_port AS ring_port,
       CAST(n AS INTEGER) AS ring_size, CAST(n_visited - 1 AS INTEGER) AS step_no
FROM walks JOIN rings USING (origin)
