SELECT device_id, polled_at, port1 AS port_in, arg_max(port2, pos) AS port_out
FROM clean_pairs
GROUP BY ALL
