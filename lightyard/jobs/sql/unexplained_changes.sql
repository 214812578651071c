SELECT * FROM route_changes AS change
WHERE NOT EXISTS (
    SELECT 1 FROM command_pairs AS c
    WHERE c.device_id = change.device_id AND c.port_in = change.port_in
      AND c.port_out = new_port_out
      AND issued_at BETWEEN previous_polled_at - INTERVAL 5 SECOND AND polled_at
) AND NOT EXISTS (
    SELECT 1 FROM accepted_commands AS c
    WHERE c.device_id = change.device_id AND http_method = 'DELETE' AND new_port_out IS NULL
      AND coalesce(pair_id, change.port_in) = change.port_in
      AND issued_at BETWEEN previous_polled_at - INTERVAL 5 SECOND AND polled_at
)
