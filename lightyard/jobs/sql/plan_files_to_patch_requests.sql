WITH rendered AS (
    SELECT plan_id, count(*) FILTER (is_valid) AS n_valid,
           count(*) FILTER (NOT is_valid) AS n_other,
           string_agg(format('<pair><ingress>{}</ingress><egress>{}</egress></pair>',
                             port_in, port_out), '' ORDER BY record_no) FILTER (is_valid) AS pairs
    FROM plan_records
    GROUP BY ALL
)
SELECT plan_id, device_id,
       CASE WHEN len(lines) > 0 AND ingress_at + egress_at IS NULL THEN 'bad_header'
            WHEN pairs IS NULL THEN 'empty'
            WHEN (config ->> 'API_URL') IS NULL THEN 'no_endpoint'
            ELSE 'ready' END AS outcome,
       coalesce(n_valid, 0) AS n_pairs, coalesce(n_other, 0) AS n_rejected,
       config ->> 'API_URL' AS url, '<cross-connects>' || pairs || '</cross-connects>' AS payload
FROM plan_sheets LEFT JOIN rendered USING (plan_id) LEFT JOIN device_configs USING (device_id)
