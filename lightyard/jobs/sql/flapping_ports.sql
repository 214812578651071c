WITH bursts AS (
    SELECT *, count(*) OVER (PARTITION BY device_id, port_in ORDER BY polled_at
                             RANGE BETWEEN INTERVAL 60 SECOND PRECEDING AND CURRENT ROW) AS burst
    FROM route_changes
)
SELECT device_id, port_in, count(*) AS n_changes, max(burst) AS max_burst,
       first(polled_at ORDER BY burst DESC, polled_at) AS peak_at
FROM bursts
GROUP BY ALL
HAVING max_burst >= 3
