WITH fits AS (
    SELECT device_id, slot, count(*) AS n_readings, min(polled_at) AS first_polled_at,
           max(polled_at) AS last_polled_at, avg(loss) AS mean_attenuation,
           regr_slope(loss, epoch_us(polled_at) / 86400e6) AS slope
    FROM slot_settings
    WHERE loss IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (slope), if(abs(slope) < 1e-6, 0, slope) AS drift_db_per_day
FROM fits
WHERE n_readings >= 5 AND last_polled_at >= first_polled_at + INTERVAL 24 HOUR
