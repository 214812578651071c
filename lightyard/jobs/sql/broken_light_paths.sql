WITH judged AS (
    SELECT *, CASE WHEN verdict IN ('missing', 'misrouted') THEN n_visited END AS broken_no
    FROM walks JOIN drift_verdicts USING (device_id, port_in)
    WHERE is_path
)
SELECT start_device, start_port, count(*) AS n_hops, count(broken_no) AS n_broken,
       count(*) FILTER (verdict = 'unobserved') AS n_unobserved, min(broken_no) AS break_hop,
       arg_min(device_id, broken_no) AS break_device, arg_min(port_in, broken_no) AS break_port,
       arg_min(verdict, broken_no) AS break_kind,
       CASE WHEN n_broken > 0 THEN 'broken'
            WHEN n_unobserved > 0 THEN 'unverified'
            ELSE 'intact' END AS path_status
FROM judged
GROUP BY start_device, start_port
