SELECT message_id, port_in, arg_max(port_out, pos) AS port_out
FROM storable_elements
WHERE target_table = 'ofs_profile'
GROUP BY ALL
