WITH errors AS (
    SELECT site, device_id, polled_at,
           polled_at - lag(polled_at) OVER (PARTITION BY site ORDER BY polled_at) AS gap
    FROM distinct_polls JOIN devices USING (device_id)
    WHERE failure = 'transport_error' AND site IS NOT NULL
), bursts AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 15 SECOND)
                  OVER (PARTITION BY site ORDER BY polled_at) AS burst
    FROM errors
)
SELECT site, min(polled_at) AS started_at, max(polled_at) AS ended_at, count(*) AS n_errors,
       count(DISTINCT device_id) AS n_devices,
       (SELECT count(*) FROM devices WHERE devices.site = bursts.site) AS n_site_devices
FROM bursts
GROUP BY site, burst
HAVING n_devices >= 3
