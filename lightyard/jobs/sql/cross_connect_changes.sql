SELECT device_id, polled_at, port_in,
       CASE WHEN old_port_out IS NULL THEN 'added'
            WHEN new_port_out IS NULL THEN 'removed'
            ELSE 'rerouted' END AS change_kind,
       old_port_out, new_port_out, previous_polled_at
FROM route_changes
