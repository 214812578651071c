WITH fits AS (
    SELECT device_id, polled_at, count(*) AS n_readings, avg(loss) AS mean_attenuation,
           regr_slope(loss, frequency) AS tilt
    FROM clean_spectra
    WHERE loss IS NOT NULL
    GROUP BY ALL
    HAVING count(DISTINCT frequency) >= 3
), spreads AS (
    SELECT fits.*, max(loss - tilt * frequency) - min(loss - tilt * frequency) AS ripple
    FROM fits JOIN clean_spectra USING (device_id, polled_at)
    GROUP BY ALL
)
SELECT device_id, polled_at, n_readings, mean_attenuation,
       if(abs(tilt) < 1e-5, 0, tilt) AS tilt_db_per_thz, if(ripple < 1e-5, 0, ripple) AS ripple_db
FROM spreads
