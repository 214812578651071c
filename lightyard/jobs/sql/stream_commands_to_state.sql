SELECT device_id, port_in, port_out FROM replayed_connections
