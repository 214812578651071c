WITH checked AS (
    SELECT plan_lines.*,
           CASE WHEN NOT is_valid THEN 'invalid'
                WHEN kind IS DISTINCT FROM 'ofs' THEN 'unknown_device'
                WHEN port_count IS NULL THEN NULL
                WHEN port_in NOT BETWEEN 1 AND port_count THEN 'out_of_range'
                WHEN port_out NOT BETWEEN port_count + 1 AND 2 * port_count THEN 'out_of_range'
           END AS defect
    FROM plan_lines LEFT JOIN devices USING (device_id)
), winners AS (
    SELECT * FROM checked
    WHERE defect IS NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY device_id, port_in)
), merged AS (
    SELECT seq, old.port_out AS old_port_out,
           count(*) OVER (PARTITION BY device_id, coalesce(winners.port_out, old.port_out)) AS users
    FROM connection_state AS old FULL JOIN winners USING (device_id, port_in)
)
SELECT seq, device_id, port_in, port_out,
       CASE WHEN defect IS NOT NULL THEN defect
            WHEN users IS NULL THEN 'superseded'
            WHEN users > 1 THEN 'egress_clash'
            WHEN old_port_out = port_out THEN 'no_change'
            WHEN old_port_out IS NOT NULL THEN 'reroute'
            ELSE 'new' END AS verdict
FROM checked LEFT JOIN merged USING (seq)
