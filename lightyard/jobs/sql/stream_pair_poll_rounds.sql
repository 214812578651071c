WITH timely AS (
    SELECT * FROM message_snapshots JOIN devices USING (device_id)
    WHERE controller_id IS NOT NULL AND abs(epoch_us(appended_at - polled_at)) <= 600e6
)
SELECT coalesce(ofs.controller_id, wss.controller_id) AS controller_id,
       ofs.message_id AS ofs_message_id, wss.message_id AS wss_message_id,
       ofs.polled_at AS ofs_polled_at, wss.polled_at AS wss_polled_at,
       ofs.n_elements AS ofs_elements, wss.n_elements AS wss_elements
FROM (SELECT * FROM timely WHERE side = 'ofs') AS ofs
FULL JOIN (SELECT * FROM timely WHERE side = 'wss') AS wss
    ON ofs.controller_id = wss.controller_id
    AND wss.polled_at BETWEEN ofs.polled_at AND ofs.polled_at + INTERVAL 4 SECOND
