WITH RECURSIVE sound AS (
    SELECT device_id, port_in, port_out FROM plan_verdicts WHERE verdict IN ('new', 'reroute')
), staying AS (
    SELECT * FROM connection_state ANTI JOIN sound USING (device_id, port_in)
    UNION
    SELECT old.*
    FROM staying
    JOIN sound USING (device_id, port_out)
    JOIN connection_state AS old ON old.device_id = sound.device_id AND old.port_in = sound.port_in
), merged AS (
    SELECT * FROM staying
    UNION ALL
    SELECT * FROM sound ANTI JOIN staying USING (device_id, port_out)
), observed AS (
    SELECT device_id, port_in,
           CASE WHEN observed_at IS NULL THEN desired_port_out ELSE observed_port_out END AS seen
    FROM desired_and_observed SEMI JOIN merged USING (device_id)
), needed AS (
    SELECT device_id, CASE WHEN port_out IS NULL THEN port_in END AS pair_id,
           '<cross-connects>'
           || string_agg(format('<pair><ingress>{}</ingress><egress>{}</egress></pair>',
                                port_in, port_out), '' ORDER BY port_in)
           || '</cross-connects>' AS payload
    FROM merged FULL JOIN observed USING (device_id, port_in)
    WHERE port_out IS DISTINCT FROM seen
    GROUP BY ALL
)
SELECT device_id, row_number() OVER (PARTITION BY device_id ORDER BY pair_id NULLS LAST) AS step_no,
       CASE WHEN pair_id IS NULL THEN 'PATCH' ELSE 'DELETE' END AS http_method, pair_id, payload,
       poll_url || coalesce('/pair=' || pair_id, '') AS url,
       config ->> '$.HEADERS.Accept' AS accept_header, content_type
FROM needed LEFT JOIN (SELECT * FROM device_configs WHERE kind = 'ofs') USING (device_id)
