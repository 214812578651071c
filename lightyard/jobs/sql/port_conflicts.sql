WITH partners AS (
    SELECT device_id, polled_at, 'ingress' AS side, port1 AS port_no, count(DISTINCT port2) AS n
    FROM clean_pairs GROUP BY ALL
    UNION ALL
    SELECT device_id, polled_at, 'egress', port2, count(DISTINCT port1)
    FROM clean_pairs GROUP BY ALL
)
SELECT device_id, side, port_no, count(*) AS n_snapshots, min(polled_at) AS first_polled_at,
       max(polled_at) AS last_polled_at, CAST(max(n) AS INTEGER) AS max_partners
FROM partners
WHERE n > 1
GROUP BY ALL
