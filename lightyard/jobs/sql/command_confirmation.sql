WITH wanted AS (
    SELECT command_id, port_in, device_id, issued_at, arg_max(port_out, place) AS port_out
    FROM command_pairs
    GROUP BY ALL
), watched AS (
    SELECT w.*, count(DISTINCT polled_at) AS n_snapshots,
           min(polled_at) FILTER (port1 = port_in AND port2 = port_out) AS confirmed_at
    FROM wanted AS w
    LEFT JOIN clean_pairs AS p
        ON p.device_id = w.device_id
        AND polled_at BETWEEN issued_at AND issued_at + INTERVAL 300 SECOND
    GROUP BY ALL
)
SELECT * EXCLUDE (issued_at), epoch_us(confirmed_at - issued_at) / 1e6 AS delay_seconds,
       CASE WHEN n_snapshots = 0 THEN 'unobserved'
            WHEN confirmed_at IS NULL THEN 'not_seen'
            ELSE 'confirmed' END AS verdict
FROM watched
