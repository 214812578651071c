SELECT * FROM connection_state AS s
WHERE NOT EXISTS (
    SELECT 1 FROM accepted_commands AS c
    WHERE c.http_method = 'DELETE' AND c.device_id = s.device_id AND c.pair_id = s.port_in
)
