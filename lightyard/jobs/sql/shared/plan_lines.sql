SELECT seq, device_id,
       TRY_CAST(regexp_extract(source_port, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) AS port_in,
       TRY_CAST(regexp_extract(destination_port, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) AS port_out,
       device_id IS NOT NULL AND port_in IS NOT NULL AND port_out IS NOT NULL AS is_valid
FROM plan_rows
