SELECT command_id, device_id, issued_at, http_method,
       generate_subscripts(regexp_extract_all(payload, '<pair>'), 1) AS place,
       CAST(unnest(regexp_extract_all(payload, '<ingress>([^<]*)', 1)) AS INTEGER) AS port_in,
       CAST(unnest(regexp_extract_all(payload, '<egress>([^<]*)', 1)) AS INTEGER) AS port_out
FROM accepted_commands
WHERE http_method <> 'DELETE'
