SELECT device_id, port_number, date_trunc('hour', polled_at) AS hour_start, count(*) AS n_readings,
       count(DISTINCT polled_at) AS n_polls, count(*) - count(loss) AS n_missing,
       min(loss) AS min_attenuation, avg(loss) AS mean_attenuation, max(loss) AS max_attenuation
FROM clean_spectra
GROUP BY ALL
