WITH fresh AS (
    SELECT * FROM message_snapshots
    WHERE side = 'ofs'
    QUALIFY polled_at = max(polled_at) OVER (PARTITION BY device_id
                                             ORDER BY appended_at, message_id)
), steps AS (
    SELECT *, lag(message_id) OVER (PARTITION BY device_id ORDER BY polled_at) AS previous_id
    FROM fresh
    QUALIFY previous_id IS NOT NULL
), earlier AS (
    SELECT steps.message_id, port_in, port_out AS old_port_out
    FROM steps JOIN message_routes ON message_routes.message_id = previous_id
)
SELECT device_id, polled_at, port_in,
       CASE WHEN old_port_out IS NULL THEN 'added'
            WHEN port_out IS NULL THEN 'removed'
            ELSE 'rerouted' END AS change_kind,
       old_port_out, port_out AS new_port_out
FROM earlier FULL JOIN message_routes USING (message_id, port_in) JOIN steps USING (message_id)
WHERE old_port_out IS DISTINCT FROM port_out
