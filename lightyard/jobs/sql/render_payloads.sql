SELECT device_id, count(*) AS n_pairs,
       '<cross-connects>'
       || string_agg(format('<pair><ingress>{}</ingress><egress>{}</egress></pair>',
                            port_in, port_out), '' ORDER BY seq)
       || '</cross-connects>' AS payload
FROM plan_lines
WHERE is_valid
GROUP BY ALL
