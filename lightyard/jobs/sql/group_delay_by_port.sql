WITH steps AS (
    SELECT low.*, high.phase - low.phase AS angle,
           (angle - 2 * pi() * floor((angle + pi()) / (2 * pi()))) / (0.025 * pi()) AS delay
    FROM slot_settings AS low
    JOIN slot_settings AS high
        ON high.device_id = low.device_id AND high.polled_at = low.polled_at
        AND high.slot = low.slot + 1 AND high.port_number = low.port_number
    WHERE isfinite(low.phase) AND isfinite(high.phase)
)
SELECT device_id, port_number, CAST(polled_at AS DATE) AS poll_date, count(*) AS n_steps,
       min(delay) AS min_delay_ps, max(delay) AS max_delay_ps, avg(abs(delay)) AS mean_abs_delay_ps
FROM steps
GROUP BY ALL
