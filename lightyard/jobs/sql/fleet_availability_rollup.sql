WITH polls AS (
    SELECT CAST(polled_at AS DATE) AS poll_date, distinct_polls.kind, device_id, failure,
           coalesce(site, 'unknown') AS site
    FROM distinct_polls LEFT JOIN devices USING (device_id)
)
SELECT poll_date, kind,
       CASE WHEN grouping(device_id) = 0 THEN 'device'
            WHEN grouping(site) = 0 THEN 'site'
            ELSE 'fleet' END AS grain,
       coalesce(CAST(device_id AS VARCHAR), site, 'all') AS unit_name,
       count(DISTINCT device_id) AS n_devices, count(*) AS n_polls,
       count(*) FILTER (failure = 'transport_error') AS n_transport_errors,
       count(*) FILTER (failure = 'http_error') AS n_http_errors,
       count(*) FILTER (failure IS NULL) / count(*) AS availability
FROM polls
GROUP BY poll_date, kind, ROLLUP (site, device_id)
