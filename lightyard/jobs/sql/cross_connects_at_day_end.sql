WITH candidates AS (
    SELECT device_id, polled_at,
           CAST(polled_at AS DATE) + CAST(unnest(range(31)) AS INTEGER) AS state_date
    FROM switch_polls
), chosen AS (
    SELECT device_id, state_date, max(polled_at) AS polled_at
    FROM candidates
    WHERE state_date <= (SELECT CAST(max(polled_at) AS DATE) FROM switch_polls)
    GROUP BY ALL
)
SELECT device_id, state_date, port_in, port_out, polled_at,
       CAST(state_date - CAST(polled_at AS DATE) AS INTEGER) AS age_days
FROM chosen JOIN stored_routes USING (device_id, polled_at)
