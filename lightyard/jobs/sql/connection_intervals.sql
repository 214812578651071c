WITH lives AS (
    SELECT *, poll_no - row_number() OVER (PARTITION BY device_id, port_in, port_out
                                           ORDER BY poll_no) AS life
    FROM stored_routes JOIN switch_polls USING (device_id, polled_at)
)
SELECT device_id, port_in, min(polled_at) AS valid_from, port_out, max(polled_at) AS last_seen_at,
       arg_max_null(next_polled_at, poll_no) AS valid_to, count(*) AS n_polls
FROM lives
GROUP BY device_id, port_in, port_out, life
