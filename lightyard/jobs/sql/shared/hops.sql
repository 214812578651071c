WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY device_id, port_in) AS hop FROM connection_state
)
SELECT here.*, to_device, to_port, loss_db, there.hop AS successor
FROM numbered AS here
LEFT JOIN current_links ON from_device = here.device_id AND from_port = here.port_out
LEFT JOIN numbered AS there ON there.device_id = to_device AND there.port_in = to_port
