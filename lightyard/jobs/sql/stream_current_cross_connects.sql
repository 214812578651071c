SELECT newest.device_id, newest.polled_at, message_id, CAST(count(pos) AS INTEGER) AS n_pairs,
       coalesce(string_agg(port_in || '>' || port_out, ',' ORDER BY pos), '') AS pairs_text
FROM newest_snapshots AS newest LEFT JOIN storable_elements USING (message_id)
WHERE side = 'ofs'
GROUP BY ALL
