WITH snapshots AS (
    SELECT * FROM message_snapshots WHERE side = 'ofs'
), wanted AS (
    SELECT message_id, port_in, port_out AS desired
    FROM snapshots JOIN connection_state USING (device_id)
)
SELECT device_id, polled_at, message_id,
       CAST(count(*) FILTER (port_out IS NULL) AS INTEGER) AS n_missing,
       CAST(count(*) FILTER (desired IS NULL) AS INTEGER) AS n_unexpected,
       CAST(count(*) FILTER (desired <> port_out) AS INTEGER) AS n_misrouted
FROM wanted FULL JOIN message_routes USING (message_id, port_in) JOIN snapshots USING (message_id)
WHERE desired IS DISTINCT FROM port_out
GROUP BY ALL
