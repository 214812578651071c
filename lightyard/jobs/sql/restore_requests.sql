WITH drifted AS (
    SELECT * FROM desired_and_observed SEMI JOIN connection_state USING (device_id)
    WHERE observed_at IS NOT NULL AND desired_port_out IS DISTINCT FROM observed_port_out
)
SELECT device_id,
       CAST(row_number() OVER (PARTITION BY device_id ORDER BY port_in) AS INTEGER) AS step_no,
       'DELETE' AS http_method, port_in AS pair_id, CAST(NULL AS VARCHAR) AS payload
FROM drifted
WHERE desired_port_out IS NULL
UNION ALL
SELECT device_id, CAST(count(*) - count(desired_port_out) + 1 AS INTEGER), 'PATCH', NULL,
       '<cross-connects>'
       || string_agg(format('<pair><ingress>{}</ingress><egress>{}</egress></pair>',
                            port_in, desired_port_out), '' ORDER BY port_in)
       || '</cross-connects>'
FROM drifted
GROUP BY device_id
HAVING count(desired_port_out) > 0
