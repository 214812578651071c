WITH winners AS (
    SELECT device_id, port_in, arg_max(port_out, seq) AS planned
    FROM plan_lines
    WHERE is_valid
    GROUP BY ALL
)
SELECT device_id, port_in, coalesce(planned, old.port_out) AS port_out,
       CASE WHEN planned = old.port_out THEN 'confirmed'
            WHEN planned <> old.port_out THEN 'updated'
            WHEN planned IS NULL THEN 'untouched'
            ELSE 'inserted' END AS effect
FROM connection_state AS old FULL JOIN winners USING (device_id, port_in)
