WITH winners AS (
    SELECT * FROM plan_records
    WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY device_id, port_in
                               ORDER BY submitted_at DESC, plan_id DESC, record_no DESC) = 1
)
SELECT device_id, port_in, coalesce(winners.port_out, connection_state.port_out) AS port_out,
       plan_id, connection_state.port_out AS previous_port_out
FROM connection_state FULL JOIN winners USING (device_id, port_in)
