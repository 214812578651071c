WITH newest AS (
    SELECT * FROM newest_snapshots WHERE side = 'ofs'
), observed AS (
    SELECT device_id, port_in, port_out FROM newest JOIN message_routes USING (message_id)
)
SELECT device_id, port_in, connection_state.port_out AS desired_port_out,
       observed.port_out AS observed_port_out, newest.polled_at AS observed_at
FROM connection_state
FULL JOIN observed USING (device_id, port_in)
LEFT JOIN newest USING (device_id)
