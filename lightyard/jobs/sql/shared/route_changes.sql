WITH earlier AS (
    SELECT device_id, next_polled_at AS polled_at, port_in, port_out
    FROM stored_routes JOIN switch_polls USING (device_id, polled_at)
)
SELECT device_id, polled_at, port_in, previous_polled_at,
       earlier.port_out AS old_port_out, stored_routes.port_out AS new_port_out
FROM earlier
FULL JOIN stored_routes USING (device_id, polled_at, port_in)
JOIN switch_polls USING (device_id, polled_at)
WHERE previous_polled_at IS NOT NULL AND old_port_out IS DISTINCT FROM new_port_out
