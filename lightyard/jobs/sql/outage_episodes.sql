WITH ordered AS (
    SELECT *, row_number() OVER by_time AS poll_no, lead(polled_at) OVER by_time AS next_at,
           count(*) FILTER (failure IS NULL) OVER by_time AS n_answered
    FROM distinct_polls
    WINDOW by_time AS (PARTITION BY device_id ORDER BY polled_at, response_id)
)
SELECT arg_min(response_id, poll_no) AS first_response_id, device_id,
       min(polled_at) AS started_at, max(polled_at) AS last_failed_at, count(*) AS n_polls,
       count(*) FILTER (failure = 'transport_error') AS n_transport_errors,
       arg_max_null(next_at, poll_no) AS recovered_at,
       epoch_us(recovered_at - started_at) / 1e6 AS outage_seconds
FROM ordered
WHERE failure IS NOT NULL
GROUP BY device_id, n_answered
