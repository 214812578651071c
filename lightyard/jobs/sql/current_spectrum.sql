SELECT newest.device_id, coalesce(pos, -1) AS pos, newest.polled_at,
       frequency, attenuation, phase, port_number
FROM newest_snapshots AS newest LEFT JOIN storable_elements USING (message_id)
WHERE side = 'wss'
