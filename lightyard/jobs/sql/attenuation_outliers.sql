WITH series AS (
    SELECT *, list_sort(list(loss) OVER (PARTITION BY device_id, slot ORDER BY polled_at
                                         ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)) AS recent
    FROM slot_settings
    WHERE loss IS NOT NULL
)
SELECT device_id, slot, polled_at, port_number, attenuation,
       recent[(len(recent) + 1) // 2] AS baseline, attenuation - baseline AS deviation
FROM series
WHERE len(recent) >= 5 AND abs(deviation) > 2
