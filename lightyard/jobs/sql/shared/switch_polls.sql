SELECT *, row_number() OVER by_time AS poll_no,
       lag(polled_at) OVER by_time AS previous_polled_at,
       lead(polled_at) OVER by_time AS next_polled_at
FROM (SELECT DISTINCT device_id, polled_at FROM clean_pairs)
WINDOW by_time AS (PARTITION BY device_id ORDER BY polled_at)
