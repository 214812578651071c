WITH snapshots AS (
    SELECT device_id, polled_at,
           list([pos, frequency, attenuation, phase, port_number] ORDER BY pos) AS readings
    FROM clean_spectra
    GROUP BY ALL
), edges AS (
    SELECT *, readings IS DISTINCT FROM
                  lag(readings) OVER (PARTITION BY device_id ORDER BY polled_at) AS differs
    FROM snapshots
), numbered AS (
    SELECT *, count(*) FILTER (differs) OVER (PARTITION BY device_id ORDER BY polled_at) AS run
    FROM edges
), runs AS (
    SELECT device_id, min(polled_at) AS polled_at, max(numbered.polled_at) AS last_seen_at,
           count(*) AS n_polls
    FROM numbered
    GROUP BY device_id, run
)
SELECT device_id, polled_at AS valid_from, pos, frequency, attenuation, phase, port_number,
       last_seen_at, n_polls
FROM runs JOIN clean_spectra USING (device_id, polled_at)
