WITH records AS (
    SELECT *, unnest(lines[2:]) AS fields, generate_subscripts(lines[2:], 1) AS record_no
    FROM plan_sheets
    WHERE ingress_at IS NOT NULL AND egress_at IS NOT NULL
)
SELECT plan_id, record_no, device_id, submitted_at,
       TRY_CAST(regexp_extract(fields[ingress_at], '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) AS port_in,
       TRY_CAST(regexp_extract(fields[egress_at], '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) AS port_out,
       port_in IS NOT NULL AND port_out IS NOT NULL AS is_valid
FROM records
